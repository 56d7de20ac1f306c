"""Operators on documents, compared with plain versions on small rows."""

import hashlib
import os
import random
import re

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from packwise.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    passages,
    pii,
    sentencepiece_codec,
    simhash,
    token_files,
    toxicity,
)
from packwise.session import new_work_path

SCHEMA = "doc_id long, text string, lang string, n_lines int, score double, word string"


def documents(spark, texts, first=0):
    """Rows with extra columns, some of them named as operators name theirs."""
    rows = [(first + i, t, None if i % 2 else "en", i, None, f"w{i}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [
    None,
    "",
    "one line that repeats\nsecond\n\n  One line THAT repeats\t",
    "ONE LINE THAT REPEATS",
    "one line that repeats\nsecond",
    "\n\n",
    "word " * 3000,
    "word " * 3000,
    "Ñandú á b ▂ \U0001f600\r\nx",
    "short",
    "short",
]


def by_id(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.select("doc_id", *columns).collect()}


def test_repeated_lines(spark):
    docs = documents(spark, ODD)
    got = by_id(line_dedup.drop_repeated_lines(docs), "text", "n_lines", "n_dropped", "lang")
    assert got[0] == ("", 1, 0, "en")
    assert got[2] == (ODD[2], 4, 0, "en")
    assert got[3] == ("", 1, 1, None)
    assert got[4] == ("second", 2, 1, "en")
    assert got[5] == ("\n\n", 3, 0, None)
    assert got[7] == ("", 1, 1, None)
    assert got[10] == ("short", 1, 0, "en")
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_exact_copies_over_several_arrivals(spark):
    folder = new_work_path(spark, "arriving")
    docs = documents(spark, ODD)
    classes, progress = new_work_path(spark, "classes"), new_work_path(spark, "progress")
    for part in (docs.filter("doc_id >= 5"), docs.filter("doc_id < 5")):
        part.write.mode("append").parquet(folder)
        exact_dedup.track_classes(spark.readStream.schema(docs.schema).parquet(folder), classes, progress)
    found = exact_dedup.resolve(spark.read.parquet(folder), exact_dedup.latest_classes(spark, classes))
    got = by_id(found, "keep_id", "group_size", "kept")
    assert got[0] == (0, 2, True) and got[1] == (0, 2, False)
    assert got[6] == (6, 2, True) and got[7] == (6, 2, False)
    assert got[10] == (9, 2, False) and got[8] == (8, 1, True)
    assert len(got) == len(ODD)


def test_exact_copies_of_an_empty_table(spark):
    folder = new_work_path(spark, "empty")
    documents(spark, ODD).limit(0).write.parquet(folder)
    assert exact_dedup.dedup_table(spark, folder).count() == 0


def brute_repeats(texts):
    seen, out = set(), []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - passages.WINDOW + 1):
            window = text[i : i + passages.WINDOW]
            if window in seen:
                gone[i : i + passages.WINDOW] = True
            seen.add(window)
        out.append(bytes(np.frombuffer(text, np.uint8)[~gone]))
    return out


def test_repeated_passages(spark, monkeypatch):
    pick = random.Random(5)
    stock = ["".join(pick.choice("abc é") for _ in range(300)) for _ in range(4)] + ["ab" * 200, "x" * 150]
    texts = [None, "", "short"] + ["".join(pick.choice(stock)[pick.randint(0, 60) :] for _ in range(3)) for _ in range(25)]
    expected = brute_repeats([(t or "").encode() for t in texts])
    for many in (passages.MANY_PIECES, 1):
        monkeypatch.setattr(passages, "MANY_PIECES", many)
        got = by_id(passages.remove_repeated_passages(documents(spark, texts)), "kept", "n_removed")
        assert [bytes(got[i][0]) for i in range(len(texts))] == expected
    assert passages.remove_repeated_passages(documents(spark, texts).limit(0)).count() == 0


def test_a_row_given_twice_keeps_its_text(spark):
    docs = documents(spark, ["a passage " * 3 + "".join(map(str, range(200)))])
    rows = passages.remove_repeated_passages(docs.unionByName(docs)).collect()
    assert [r.n_removed for r in rows] == [0, 0]


def test_suffix_levels_grow_geometrically():
    index, seen = passages.SuffixLevels(), set()
    pick = np.random.default_rng(1)
    for _ in range(40):
        keys = pick.integers(0, 3000, 50).astype(np.uint64)
        expected = []
        for key in keys.tolist():
            expected.append(key in seen)
            seen.add(key)
        assert index.add(keys, keys).tolist() == expected
    sizes = [len(k) for k, _ in index.levels]
    assert sizes == sorted(sizes, reverse=True) and len(sizes) < 12


def test_benchmark_text(spark):
    item = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([(1, item), (2, "Tiny item"), (3, None), (1, item)], "item_id long, text string")
    texts = [None, "", f"before {item.upper()} after", "a tiny, item here", " ".join(item.split()[:12]), "x " * 400 + item]
    got = by_id(
        decontamination.find_contamination(documents(spark, texts), items), "n_words", "n_hit", "items", "contaminated", "clean_text"
    )
    assert got[0] == (0, 0, [], False, None)
    assert got[2] == (22, 20, ["1"], True, "before after")
    assert got[3] == (4, 2, ["2"], True, "a here")
    assert got[4][1:4] == (0, [], False)
    assert got[5][1:4] == (20, ["1"], False)
    kept = by_id(decontamination.remove_contamination(documents(spark, texts), items), "text", "word")
    assert 2 not in kept and kept[5] == (texts[5], "w5")
    assert decontamination.find_contamination(documents(spark, texts).limit(0), items).count() == 0
    without = by_id(decontamination.find_contamination(documents(spark, texts), items.limit(0)), "n_words", "n_hit")
    assert without[2] == (22, 0)


def test_benchmark_in_many_blocks(spark):
    pick = random.Random(9)
    item_texts = [" ".join(pick.choices("abcdef", k=pick.randint(1, 12))) for _ in range(40)]
    items = spark.createDataFrame(list(enumerate(item_texts)), "item_id int, text string")
    texts = [" ".join(pick.choices("abcdefg", k=50)) for _ in range(30)]
    results = [
        by_id(
            decontamination.find_contamination(documents(spark, texts), items, window=4, block_chars=chars),
            "n_words", "n_hit", "items", "contaminated", "clean_text",
        )
        for chars in (60, 10**6)
    ]
    assert results[0] == results[1] and any(hit for _, hit, *_ in results[0].values())


def test_automaton_against_all_windows():
    pick = random.Random(3)
    for _ in range(200):
        items = [(i, [pick.choice("abc") for _ in range(pick.randint(1, 9))]) for i in range(5)]
        words = [pick.choice("abcd") for _ in range(60)]
        runs, found = decontamination.ItemAutomaton.build(items, 4).scan(words)
        hit, expected = set(), set()
        for item, own in items:
            size = min(4, len(own))
            for at in range(len(own) - size + 1):
                for i in range(len(words) - size + 1):
                    if words[i : i + size] == own[at : at + size]:
                        hit.update(range(i, i + size))
                        expected.add(item)
        assert {i for a, b in runs for i in range(a, b)} == hit and found == expected


def test_fingerprints_group_like_all_pairs(spark):
    pick = random.Random(2)
    centres = [pick.getrandbits(64) for _ in range(30)]
    prints = {0, *centres}
    for centre in centres:
        for _ in range(20):
            centre ^= sum(1 << b for b in pick.sample(range(64), pick.randint(0, 6)))
            prints.add(centre)
    prints = sorted(prints)
    nodes = spark.createDataFrame(
        [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "node long, fingerprint long"
    )
    groups = list(range(len(prints)))

    def top(x):
        while groups[x] != x:
            x = groups[x]
        return x

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4:
                low, high = sorted((top(i), top(j)))
                groups[high] = low
    got = {r.node: r.component for r in simhash.connected_components(simhash.near_links(nodes)).collect()}
    assert [got.get(i, i) for i in range(len(prints))] == [top(i) for i in range(len(prints))]


def test_near_duplicates_of_odd_texts(spark):
    docs = documents(spark, ODD)
    got = by_id(simhash.group_near_duplicates(docs), "fingerprint", "component_id")
    assert got[0] == got[1] == got[5] == ("0" * 16, 0)
    assert got[7] == (got[6][0], 6) and len(got) == len(ODD)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()}.isdisjoint({1, 5, 7, 10})
    assert simhash.group_near_duplicates(docs.limit(0)).count() == 0


def test_pieces_round_trip_and_equal_the_librarys(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*ODD, "  two  spaces \n\ttab ", " ", "a" * 5000]
    got = by_id(sentencepiece_codec.encode_and_check(documents(spark, texts), path), "text_sha256", "ids")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for i, text in enumerate(texts):
        assert got[i] == (hashlib.sha256((text or "").encode()).hexdigest(), library.encode(text or ""))
    empty = sentencepiece_codec.encode_and_check(documents(spark, texts).limit(0), path)
    assert empty.count() == 0


def test_token_files(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "It's 3.5%, isn't it?!.. <|endoftext|>.", "The the THE, the.", "\u0130$ Caf\u00c9### x|y"]
    out = new_work_path(spark, "tokens")
    token_files.write_tokens(documents(spark, texts).repartition(5), path, out, end_id=2, block_bytes=64)
    plain, start = Tokenizer.from_file(path), 0
    got = by_id(token_files.read_tokens(spark, out), "start", "n_tokens", "ids")
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i][0], got[i][1], np.frombuffer(got[i][2], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert token_files.read_document(spark, out, 11) == np.frombuffer(got[11][2], "<u4").tolist()
    assert token_files.read_document(spark, out, 999) is None


def test_personal_data(spark):
    # Names, addresses and numbers are made up for the test.
    texts = [None, "", "a@b.co_x@y.zz 300.1.1.1 10.0.0.1.5", "card 4111 1111 1111 1111 call +1 (555) 010-9999", "a" * 50_000 + "@"]
    texts += [f"visitor {i} asked Zyxwold at zyx@example.com about things" for i in range(4)]
    texts += ["Zyxwold was not seen", *(f"about things number{i}" for i in range(40))]
    docs = documents(spark, texts)
    spans = by_id(pii.find_spans(docs).select("doc_id", pii.span_text(F.col("spans")).alias("s")), "s")
    assert spans[0] == spans[1] == spans[4] == ("",)
    assert spans[2][0] == "email:0:6,email:6:13,ip:24:32"
    assert [s.split(":")[0] for s in spans[3][0].split(",")] == ["card", "phone"]
    assert "zyx" not in "".join(spans[9]) and re.search(r"(general|remove):0:7", spans[9][0])
    clean = by_id(pii.sanitise(docs), "text", "word")
    assert clean[0] == (None, "w0") and "[email]" in clean[5][0] and "Zyxwold" not in clean[9][0]


def test_words_far_from_an_identifier_reveal_it(spark):
    # The name and the address are made up for the test.
    filler = " ".join(f"filler{i}" for i in range(60))
    texts = [f"Report by Quorvane {filler} contact qv@example.com" for _ in range(10)] + [filler] * 90
    kinds = {r.word: r.kind for r in pii.revealing_words(documents(spark, texts)).collect()}
    assert "quorvane" in kinds and "filler" not in kinds


def test_short_names_and_numbers_reveal_an_identifier(spark):
    # The names, the case number and the address are made up for the test.
    texts = ["Ng alias anna77 in case 40718 wrote from ng@example.com"] * 4 + ["in case 3 an alias wrote from 7 to 9"] * 8
    texts.append("Case 40718: NG or Anna77")
    spans = by_id(pii.find_spans(documents(spark, texts)), "spans")
    assert [(s.start, s.end) for s in spans[12][0]] == [(5, 10), (12, 14), (18, 24)]


def test_corpus_size_does_not_make_words_revealing(spark):
    # The words and the address are made up for the test.
    def kinds(others):
        texts = ["harmless Quorvane qv@example.com"] * 3 + ["harmless"] * 9 + ["other"] * others
        docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
        return {r.word: r.kind for r in pii.revealing_words(docs).collect()}

    assert kinds(20) == kinds(50_000) == {"quorvane": "remove"}


def test_toxicity_learns_and_ignores_group_names(spark):
    # Sentences are made up; in the sample one group is mostly in toxic ones.
    pick = random.Random(6)
    filler = [f"{a}{b}ra" for a in "bcdfg" for b in "aeiou"]

    def say(*words):
        return " ".join(pick.sample([*pick.sample(filler, 8), *words], 8 + len(words)))

    texts, toxic = [], []
    for i in range(400):
        bad = i % 2
        group = "women" if pick.random() < (0.9 if bad else 0.1) else "men"
        texts.append(say(group, *(["horrid"] if bad and pick.random() < 0.8 else [])))
        toxic.append(bad)
    plain, fair = toxicity.fit(texts, toxic, fairness=0), toxicity.fit(texts, toxic)
    gap = [abs(m.logit(["women"]) - m.logit(["men"])) for m in (plain, fair)]
    assert gap[1] < 0.2 * gap[0]
    docs = documents(spark, [None, "", "horrid women", "bara men"])
    got = by_id(toxicity.score(docs, fair).select("row.doc_id", "score"), "score")
    assert got[0] == got[1] and got[2][0] > 0.5 > got[3][0]
    kept = toxicity.drop_toxic(docs, fair)
    assert kept.columns == docs.columns and 2 not in {r.doc_id for r in kept.collect()}
    assert toxicity.fit([], []).logit(["x"]) < 0 < toxicity.fit(["x"], [1]).logit(["x"])
