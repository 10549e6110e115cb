"""Decontamination, personal data, sharding and line templates against plain
Python versions, on small rows made up for the tests."""

import re
import string

import pytest

from tessera.llm import decontamination, line_templates, personal_data, sharding

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def overlap(docs, bench):
    out = []
    for i, text in docs:
        w, hit, items = words(text), set(), set()
        for item, t in bench:
            iw = words(t)
            for s in range(max(1, len(iw) - 12) if iw else 0):
                window = iw[s : s + 13]
                for p in range(len(w) - len(window) + 1):
                    if w[p : p + len(window)] == window:
                        hit |= set(range(p, p + len(window)))
                        items |= {str(item)} - {"None"}
        out.append((i, len(w), len(hit), sorted(items)))
    return sorted(out, key=str)


PASSAGE = " ".join(f"word{i}" for i in range(20))
# Made-up documents: a passage whole, cut short, twice, in other case, repeated rows, no text.
DOCS = [
    (1, f"Before it. {PASSAGE}; after it"),
    (2, " ".join(PASSAGE.split()[:12])),
    (3, f"{PASSAGE} x {PASSAGE}".upper()),
    (4, None), (5, ""), (6, "short Item here, Élan élan"), (7, "... !!"),
    (3, f"{PASSAGE} x {PASSAGE}".upper()), (None, PASSAGE), (8, "word3 " * 50),
    (9, "one two three four " * 2000 + PASSAGE),
]
BENCH = [(1, PASSAGE), (2, "short item"), (3, None), (4, ""), (5, "Élan"), (6, " ".join(PASSAGE.split()[3:18])), (None, "four one"), (1, PASSAGE)]


@pytest.mark.parametrize("bench", [BENCH, BENCH[:1], [], [(9, "none of these words at all occur anywhere")]])
@pytest.mark.parametrize("block", [100_000, 3])
def test_benchmark_overlap(spark, monkeypatch, bench, block):
    monkeypatch.setattr(decontamination, "BLOCK_ROWS", block)
    docs = spark.createDataFrame([(*d, "x", 1) for d in DOCS], "doc_id long, text string, item string, w int")
    got = decontamination.benchmark_overlap(docs, spark.createDataFrame(bench, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == overlap(DOCS, bench)


def test_benchmark_overlap_of_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decontamination.benchmark_overlap(none, spark.createDataFrame(BENCH, "item_id long, text string")).count() == 0


def luhn(d):
    s = 0
    for i, c in enumerate(reversed(d)):
        x = int(c) * (1 + i % 2)
        s += x - 9 * (x > 9)
    return s % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}
# Made-up personal data, whole and broken.
TEXTS = [
    "write to a.b+c@x-y.example.org, or a@b.c_d@e.f or x@y; 10.0.0.255 and 1.2.3.4.5.6.7.8 and 256.1.1.1",
    "ñandú 😀 4539 1488 0343 6467, 4539-1488-0343-6468 and 4539148803436467 1",
    "call +1 (269) 555-0123 or +44 20 7946 0958- or +12 or +1234567890123456",
    "iban GB82 WEST 1234 5698 7654 32 AND GB82WEST12345698765433; ssn 123-45-6789, code 123-45-6789",
    None, "", "a" * 200_000, "1" * 100_000, "a." * 50_000 + "@b" + ".c" * 50_000, "0001.002.3.4 tel 555-123-4567",
    "a@b.cc " * 3000, "+1" + " " * 50_000, "@@..@a.b@c.d",
]


def test_personal_data(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], None), (None, TEXTS[2], None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3)
    got = sorted(((r[0], [tuple(s)[:3] for s in r[1] if s["base"]]) for r in personal_data.find_personal_data(df).collect()), key=str)
    want = []
    for i, t, _ in rows:
        want.append((i, [(k, m.start(), m.end()) for k, (p, ok) in PLAIN.items() for m in re.finditer(p, t or "") if len(t) != 200_000 and ok(m.group())] if t and len(t) < 100_000 else None))
    for g, w in zip(got, sorted(want, key=lambda x: str((x[0],)))):
        if w[1] is not None:
            assert g == w
    added = {r[0]: [(s[0], TEXTS[r[0]][s[1] : s[2]]) for s in r[1] if not s["base"]] for r in personal_data.find_personal_data(df.where("doc_id is not null")).collect()}
    assert added[3] == [("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789")]
    assert added[9] == [("local_phone", "555-123-4567")]


def test_personal_data_in_lists_and_before_its_word(spark):
    # Made-up numbers.
    ssn = [f"{i}-45-6789" for i in range(123, 130)]
    far = " and then a good deal of other text follows here "
    cases = [
        ("SSN " + ", ".join(ssn), ssn),
        (f"{ssn[0]} (SSN)", ssn[:1]),
        (f"{ssn[0]}, {ssn[1]} (SSN)", ssn[:2]),
        (f"ssn {ssn[0]} for him, {ssn[1]} for her{far}{ssn[2]}", ssn[:2]),
        (f"{ssn[0]}{far}ssn {ssn[1]} or {ssn[2]}; {ssn[3]}{far}{ssn[4]}, {ssn[5]}", ssn[1:4]),
        (f"parts {ssn[0]}, {ssn[1]}", []),
        ("Tel. 555-123-4567 / 555-123-4568, 555-123-4569 and 555-123-4570", ["555-123-4567", "555-123-4568", "555-123-4569", "555-123-4570"]),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    for r in personal_data.find_personal_data(df).collect():
        text, want = cases[r.doc_id]
        assert [text[s.start : s.end] for s in r.spans] == want


@pytest.mark.parametrize("parts", ["4", "40"])
def test_shards_of_equal_bytes(spark, parts):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        rows = [(i, f"text {i * 7919 % 5000} " * (i % 17), 5) for i in range(3000)] + [(i, "the same text", 5) for i in range(3000, 4500)]
        rows += [(None, None, 5), (-(2**63), None, 5), (2**63 - 1, "", 5)]
        out = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(5), 16).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(((r.doc_id, r.text) for r in out), key=str) == sorted(((r[0], r[1]) for r in rows), key=str)
    size = {s: sum(r["size"] for r in out if r["shard"] == s) for s in range(16)}
    largest = max(r["size"] for r in out)
    assert max(size.values()) - min(size.values()) <= 2 * (largest + 0.001 * sum(size.values()) / 16)
    for s in range(16):
        assert sorted(r["slot"] for r in out if r["shard"] == s) == list(range(sum(r["shard"] == s for r in out)))


def test_shards_of_few_or_no_documents(spark):
    schema = "doc_id long, text string"
    assert sharding.shard_by_bytes(spark.createDataFrame([], schema)).count() == 0
    one = sharding.shard_by_bytes(spark.createDataFrame([(1, "é")], schema)).collect()
    assert [(r["size"], r["slot"]) for r in one] == [(3, 0)]


def test_recurring_lines(spark):
    long = "this notice names order 123 of the shop and asks you to keep it for your records"
    rows = [(i, f"own line {chr(97 + i)}\n{long.replace('123', str(i))}\nread more about us\nyes", "x") for i in range(12)]
    rows += [(20, None, "x"), (21, "", "x"), (None, long, "x"), (22, "only a few words here\n\nonly a few words here", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lines_dropped string")
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(df).collect()}
    assert len(got) == len(rows)
    # A missing id sorts before others, so it does not count as the first document.
    assert got[0].text == rows[0][1]
    assert got[5].text == "own line f\nyes" and got[5].lines_dropped == 2
    assert got[20].text is None and got[21].text == "" and got[22].text == rows[-1][1]
    assert got[None].text == ""
    assert line_templates.drop_recurring_lines(df.limit(0)).count() == 0


def test_lines_that_only_open_alike_stay(spark):
    # Made-up lines: one opening with different ends, and near copies of one of them.
    opening = "please read the following text with care and then answer this question:"
    ends = ["why do rivers bend where the land is flat and soft", "how long may bread rest before it goes into an oven", "who wrote down which ships came in during that cold winter"]
    rows = [(i, f"{opening} {e}") for i, e in enumerate(ends)]
    rows += [(3, rows[1][1]), (4, rows[1][1].replace("bread", "dough"))]
    assert len({len(t.split()) for _, t in rows[:2]}) == 1
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {**dict(rows[:3]), 3: "", 4: ""}
