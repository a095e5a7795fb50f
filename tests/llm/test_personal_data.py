"""Personal data in random and in very long texts, against Python's own regular expressions. All values are made up."""

import random
import re

from pyspark.sql import functions as F

from vintage.llm import disclosure

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _found(text):
    return [(kind, m.start(), m.end(), m.group()) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text) if _valid(kind, m.group())]


def _clean(text, spans):
    at, out = 0, ""
    for _, start, end, kind in sorted((0, s, e, k) for k, s, e, _ in spans):
        if start >= at:
            out += text[at:start] + f"[{kind.upper()}]"
        at = max(at, end)
    return out + text[at:]


def test_random_texts_give_the_same_spans_and_clean_texts(spark):
    rng = random.Random(6)
    parts = ["1.2.3.4", "250.1.1.1", "999", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234-5678", "a.b@x.org",
             "@", "x@y", ".", "-", " ", " ", "\n", "é😀", "word", "7", "12", "+1"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += [("é" * rng.randint(900, 1100) + rng.choice(parts[:8]) + "x" * rng.randint(900, 3000)) * 3 for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("spans", disclosure.personal_data(F.col("text")))
    rows = docs.select("id", "spans", disclosure._cleaned(F.col("text"), F.col("spans")).alias("clean")).collect()
    assert len(rows) == len(texts) and any(r["spans"] for r in rows)
    for r in rows:
        want = _found(texts[r["id"]])
        assert [tuple(s) for s in r["spans"]] == want
        assert r["clean"] == _clean(texts[r["id"]], want)


def test_a_long_list_of_numbers_takes_seconds(spark):
    rng = random.Random(1)
    text = "\n".join(".".join(str(rng.randrange(256)) for _ in range(4)) for _ in range(50_000))
    rows = disclosure.protect(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert sum(s["kind"] == "ip" for s in rows[0]["spans"]) == 50_000
    assert rows[0]["clean"].count("[IP]") == 50_000 and not re.search("[0-9]", rows[0]["clean"])


def test_texts_are_told_apart_without_being_shuffled(spark):
    texts = ["one two", "two one", "one two", "", None, "mail a@x.org one", "1 2"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("base", disclosure.personal_data(F.col("text")))
    found = disclosure._distinct_texts(docs.where("text is not null"))
    assert found.columns == ["digest", "words"]
    assert sorted(r["words"] for r in found.collect()) == ["", "", " mail one", " one two", " two one"]


def test_terms_are_the_same_whether_or_not_texts_with_personal_data_are_given(spark):
    texts = [f"plain words number{i}" for i in range(300)] + [f"secret club of u{i}@club.org" for i in range(40)] * 2 + [None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    held = docs.withColumn("base", disclosure.personal_data(F.col("text"))).where(F.size("base") > 0)
    alone, given = (sorted(map(tuple, disclosure.revealing_terms(docs, held=h).collect())) for h in (None, held))
    assert alone == given
    assert {(e, t) for e, t, _ in alone} == {(e, t) for e in ("email", "email:@club.org") for t in ("secret", "club")}
