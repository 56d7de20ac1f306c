"""Operators and the whole pipeline, compared with plain Python on small rows."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from packwise.llm import exact_dedup, line_dedup, pii, simhash
from packwise.session import new_work_path

STOCK = [
    "Terms of use apply.", "  terms of USE apply.\t", "short", "", " ", "A line that others hold too", "Ñandú überall \x0b",
    "write to ana@example.org now", "call +34 (91) 555-01 23 or 10.0.0.255", "4111 1111 1111 1111", "10.0.0.256 1.2.3.4.5",
    "a@b a@b.c. x@-.-.", "+1 2", "+123456789012345678", "5500-0000-0000-0004x", "é@example.com", "1 2 3 4 5 6 7 8 9 0 1 2 3",
]  # made up for the test


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(21)
    made = ["\n".join(pick.choices(STOCK, k=pick.randint(0, 6))) for _ in range(150)]
    return [None, "", "\n", " \r\n", *made, *(t.replace(" ", " \t ") for t in made[:20])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)


def test_repeated_lines(docs, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = {k for k, ids in holders.items() if len(k) >= 10 and len(ids) >= 2}
    for r in line_dedup.drop_repeated_lines(docs).collect():
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [t for t in lines if key(t) not in gone or min(holders[key(t)]) == r.doc_id]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_exact_copies(spark, docs, texts):
    folder = new_work_path(spark, "copies")
    docs.write.parquet(folder)
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub("[ \t\n\x0b\x0c\r]+", " ", text or "")].append(i)
    expected = {i: (ids[0], len(ids), i == ids[0]) for ids in groups.values() for i in ids}
    found = exact_dedup.dedup_table(spark, folder).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(docs, texts):
    found = simhash.group_near_duplicates(docs, shingle_words=4, max_bits=4).collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    group = list(range(len(prints)))
    for _ in prints:
        near = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
        if near == group:
            break
        group = near
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def plain_identifiers(text):
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d // 10 + d % 10 for d in doubled) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(re.sub("[ -]", "", t)) <= 19 and luhn(re.sub("[ -]", "", t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.findall("[0-9]", t)) <= 15),
    }
    found = [(m.start(), i, kind, m.end()) for i, (kind, (p, ok)) in enumerate(patterns.items()) for m in re.finditer(p, text) if ok(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_identifiers(texts):
    seen = Counter()
    for text in filter(None, texts):
        assert pii.identifiers(text) == plain_identifiers(text)
        seen.update(kind for kind, _, _ in pii.identifiers(text))
    assert set(seen) == {"email", "ip", "card", "phone"}


def test_pipeline_stages_take_effect(spark, tiny):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    before = {r.doc_id: r.text for r in docs.collect()}
    stages = dict(corpus_pipeline.STAGES)
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(os.path.join(tiny, "labels.parquet")).collect()}
    kept = {r.doc_id for r in stages["toxicity"](spark, docs, tiny).collect()}
    clean = {i for i, toxic in labels.items() if toxic == 0 and i in before}
    assert len(kept & clean) >= 0.95 * len(clean)
    assert not kept >= {i for i, toxic in labels.items() if toxic == 1}
    # A copy of every document under a new id adds nothing to the result.
    twice = docs.unionByName(docs.withColumn("doc_id", docs.doc_id + 1_000_000))
    once = {r.doc_id for r in stages["near_dedup"](spark, docs, tiny).collect()}
    assert {r.doc_id for r in stages["near_dedup"](spark, twice, tiny).collect()} == once
    final = corpus_pipeline.run(spark, tiny)
    ids = [r.doc_id for r in final.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and set(ids) <= kept and len(ids) > len(before) / 2
