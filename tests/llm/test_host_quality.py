"""Quality measures and host verdicts."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from packwise.llm import host_quality

TEXTS = [
    None,
    "",
    " \n\t\n ",
    "line\nline\n line\nline \n\nother # $5 <b>",
    "a b c d e f g h i " * 3,
    "a b c d e f g h x a b c d e f g h",
    "one two three four five six seven",
    "é ñ\r\né ñ\r\n" * 30,
    "w" * 5000 + " |&%*" * 9,
]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    symbols = sum(text.count(s) for s in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_python():
    found = host_quality.measure(pa.array(TEXTS, pa.string()))
    got = list(zip(*(found[m].tolist() for m in host_quality.MEASURES), strict=True))
    assert got == [plain_measures(t) for t in TEXTS]


def page(host, i, good):
    text = " ".join(f"word{i}x{k}" for k in range(40)) if good else f"menu {i}"
    return f"https://user@{host}:80/p?{i}", text, i, None


@pytest.fixture(scope="module")
def pages(spark):
    rows = [page("Good.example", i, i % 10 > 0) for i in range(200)]
    rows += [page("bad.example", i, i % 10 == 0) for i in range(200)]
    rows += [page(f"small{i}.example", i, i % 3 > 0) for i in range(60)]
    rows += [(None, "menu", 1, 1), (None, "menu", 1, 1)]
    return spark.createDataFrame(rows, "source string, text string, kept int, host int")


def test_a_host_of_failing_pages_is_rejected_whole(pages):
    got = host_quality.judge(pages)
    assert got.count() == pages.count()
    by_host = {r.h: r for r in got.groupBy(host_quality.host_of(F.col("source")).alias("h")).agg(
        F.count_if("kept").alias("kept"), F.count_if("host_failed").alias("failed")).collect()}
    assert (by_host["good.example"].kept, by_host["good.example"].failed) == (180, 0)
    assert (by_host["bad.example"].kept, by_host["bad.example"].failed) == (0, 200)
    assert by_host[None].failed == 0
    assert got.filter("base_failed and kept").count() == 0


def test_one_bad_page_does_not_reject_its_host(spark):
    """Hosts that differ by chance alone are all judged by the common share."""
    rows = [page(f"h{i // 4}.example", i, i % 4 > 0) for i in range(400)] + [page("lone.example", 1, False)]
    got = host_quality.judge(spark.createDataFrame(rows, "source string, text string, kept int, host int"))
    assert got.filter("host_failed").count() == 0


def test_no_documents(pages):
    assert host_quality.judge(pages.limit(0)).count() == 0
