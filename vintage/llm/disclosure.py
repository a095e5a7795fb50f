"""Removal of personal data and of the words that would give it away.

Patterns find personal data: e-mail addresses, IP addresses, card and phone
numbers. Each distinct value is a protected entity, and so are its mail
domain and its kind. The texts that mention it then show which other words reveal
it: with p(e) the share of texts that mention an entity and p(e|t) its share of the
texts with a term, the term gives away

    1 + log p(e|t) / -log p(e)

of the entity's information content (its pointwise mutual information over its
information; Sanchez and Batet, 2016). In documents that mention the entity,
terms above one threshold are generalised, above another removed. All of it is
Spark expressions, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.llm.texts import read_table

# Each pattern gives the matches of its plain form in the comment. Possessive
# repeats and the conditions in front keep the search linear in the text.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"[\p{L}\p{N}]{3,}"
_BLOCK = 1_024
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _small_number(part: Column) -> Column:
    """Whether a string of digits is at most 255."""
    digits = F.regexp_replace(part, "^0+", "")
    return (F.length(digits) < 3) | ((F.length(digits) == 3) & (digits <= "255"))


def _luhn(digits: Column) -> Column:
    """The Luhn checksum of a string of 13 to 19 digits."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), _small_number),
    "card": lambda v: F.when(F.length(_digits(v)).between(13, 19), _luhn(_digits(v))).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _running(values: Column, op: Callable[[Column, Column], Column]) -> Column:
    """Each value of an array combined by ``op`` with all before it.

    Values meet those 1, 2, 4, ... places before them, so the work grows with
    the length times its logarithm, and no array grows element by element.
    """
    def step(so_far: Column, gap: Column) -> Column:
        met = F.transform(so_far, lambda x, i: F.when(i >= gap, op(x, F.get(so_far, i - gap))).otherwise(x))
        return F.when(gap < F.size(so_far), met).otherwise(so_far)
    return F.aggregate(F.array(*(F.lit(1 << k) for k in range(31))), values, step)


def matches(text: Column, pattern: Column, kind: str) -> Column:
    """Leftmost, non-overlapping matches as spans in code points, the end exclusive."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    sizes = F.zip_with(F.split(text, pattern, -1), found, lambda gap, hit: F.length(gap) + F.coalesce(F.length(hit), F.lit(0)))
    spans = F.zip_with(_running(sizes, lambda x, y: x + y), found, lambda end, hit: F.struct(
        F.lit(kind).alias("kind"), (end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("value")))
    return F.when(F.size(found) > 0, F.slice(spans, F.lit(1), F.size(found))).otherwise(F.array().cast(_SPANS))


def personal_data(text: Column) -> Column:
    """All valid personal data of a text: by kind in the order of ``PATTERNS``, then by start."""
    def valid(kind: str) -> Column:
        return F.filter(matches(text, F.lit(PATTERNS[kind]), kind), lambda span: VALID[kind](span["value"]))
    return F.concat(*map(valid, PATTERNS))


def _entities(spans: Column) -> Column:
    """What a text's personal data protects: each value, whatever its spelling, its mail domain and its kind."""
    def levels(span: Column) -> Column:
        value = F.when(span["kind"].isin("card", "phone"), _digits(span["value"])).otherwise(F.lower(span["value"]))
        domain = F.when(span["kind"] == "email", F.array(F.concat(F.lit("email:@"), F.substring_index(value, "@", -1))))
        return F.concat(F.array(span["kind"], F.concat(span["kind"], F.lit(":"), value)),
                        F.coalesce(domain, F.array().cast("array<string>")))
    return F.array_distinct(F.flatten(F.transform(spans, levels)))


def _terms(text: Column, spans: Column) -> Column:
    """The distinct words of a text outside its personal data, in lower case."""
    blank = F.transform(spans, lambda s: s.withField("kind", F.lit("")))
    return F.array_distinct(F.regexp_extract_all(F.lower(_cleaned(text, blank)), F.lit(TERM), F.lit(0)))


def _distinct_texts(texts: DataFrame, *columns: Column) -> DataFrame:
    """One row per distinct ``text``: its ``digest``, the given columns, and its terms as ``words`` with a space before each.

    Both are shorter to shuffle than the text. ``texts`` also has ``base``, the personal data.
    """
    words = F.array_join(F.concat(F.array(F.lit("")), _terms(F.col("text"), F.col("base"))), " ")
    return texts.select(F.unhex(F.sha2("text", 256)).alias("digest"), *columns, words.alias("words")).distinct()


def revealing_terms(docs: DataFrame, min_texts: int = 5, generalise_at: float = 0.85, held: DataFrame | None = None) -> DataFrame:
    """Terms that give away an entity: ``entity``, ``term``, ``revealed`` (share of its information).

    ``docs`` has ``text``; equal texts count once, however often they are
    copied. A term counts with an entity wherever both are in one text. Most
    values are mentioned too rarely to show anything, so their mentions also
    count for their mail domain and for their kind.

    Fewer than ``min_texts`` common texts prove nothing. Nor does a match so
    weak that chance alone would give one among all terms, as it soon does with
    an entity that many texts mention.

    Only texts with personal data are searched for an entity's terms, and only
    for entities with enough texts. ``held`` gives these texts, as ``text`` and
    ``base`` (their personal data), where they are already known.
    """
    each = F.explode(F.split("words", " ")).alias("term")       # the first is "" and counts the text
    texts = docs.select("text").withColumn("base", personal_data(F.col("text")))
    counts = (_distinct_texts(texts).select(each).groupBy("term").agg(F.count("term").alias("n_term"))
              .where(F.col("n_term") >= min_texts).checkpoint())
    terms = counts.where("term <> ''")
    total = counts.agg(F.max("n_term").alias("n_texts"), F.count("n_term").alias("n_terms"))

    held = texts.where(F.size("base") > 0) if held is None else held
    held = _distinct_texts(held, _entities(F.col("base")).alias("entities")).checkpoint()
    entities = held.select("digest", F.explode("entities").alias("entity"))
    mentions = entities.groupBy("entity").agg(F.count("digest").alias("n_entity")).where(F.col("n_entity") >= min_texts)
    # Each text gives hundreds of pairs. Partitions of a set number are not merged for being small before that.
    words = held.select("digest", "words").repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "digest")
    both = (entities.join(mentions.select("entity"), "entity").join(words, "digest").select("entity", each)
            .groupBy("entity", "term").agg(F.count("term").alias("n_both")).where(F.col("n_both") >= min_texts))

    usual = F.col("n_entity") / F.col("n_texts")
    share = F.col("n_both") / F.col("n_term")
    without = F.when(share < 1, (F.col("n_term") - F.col("n_both")) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    surprise = F.col("n_both") * F.log(share / usual) + without     # Chernoff bound of such a match by chance, as -log
    return (both.join(terms, "term").join(mentions, "entity").join(F.broadcast(total))   # one row
            .where((usual < 1) & (share > usual)).where(surprise > F.log("n_terms"))
            .select("entity", "term", (1 - F.log(share) / F.log(usual)).alias("revealed"))
            .where(F.col("revealed") >= generalise_at))


def protect(docs: DataFrame, generalise_at: float = 0.85, remove_at: float = 0.95, key: str = "doc_id",
            text: str = "text") -> DataFrame:
    """Find and remove personal data and the terms that reveal it.

    Returns one row per input row: ``key``, ``spans`` (kind, start, end, value;
    by kind: email, ip, card, phone, generalised, removed; then by start) and
    ``clean``, the text with personal data as ``[EMAIL]`` and the like,
    revealing terms as ``[NUMBER]`` or ``[WORD]``, or gone.

    A null text counts as empty and has no spans. Repeated rows each give their
    own row; rows with a null key lose their personal data, but no revealing
    terms. An empty table gives an empty one; other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = rows.withColumn("base", personal_data(F.col("text")))
    plain = found.where(F.size("base") == 0).select(F.col("id").alias(key), F.col("base").alias("spans"), F.col("text").alias("clean"))
    held = found.where(F.size("base") > 0).checkpoint()     # only these can have revealing terms
    terms = revealing_terms(rows, generalise_at=generalise_at, held=held)

    entities = held.select("id", F.explode(_entities(F.col("base"))).alias("entity")).distinct()
    words = held.select("id", F.explode(_terms(F.col("text"), F.col("base"))).alias("term"))
    worst = words.join(terms, "term").join(entities, ["id", "entity"]).groupBy("id", "term").agg(F.max("revealed").alias("revealed"))
    listed = [F.array_join(F.collect_set(F.when(test, F.col("term"))), "|").alias(name) for name, test in (
        ("generalised", F.col("revealed") < remove_at), ("removed", F.col("revealed") >= remove_at))]
    held = held.join(worst.groupBy("id").agg(*listed), "id", "left")

    base = F.col("base")
    places = [F.when(F.coalesce(F.col(kind), F.lit("")) != "", F.filter(
        matches(F.col("text"), F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col(kind), F.lit(r")(?![\p{L}\p{N}])")), kind),
        lambda t: ~F.exists(base, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))))
        .otherwise(F.array().cast(_SPANS)) for kind in ("generalised", "removed")]
    held = held.withColumn("spans", F.concat(base, *places))
    return plain.union(held.select(F.col("id").alias(key), "spans", _cleaned(F.col("text"), F.col("spans")).alias("clean")))


def _part(blocks: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` until before ``end`` of a text given in blocks of ``_BLOCK``."""
    first, last = F.floor(start / _BLOCK).cast("int"), F.floor(end / _BLOCK).cast("int")
    head = F.substring(F.get(blocks, first), start % _BLOCK + 1, F.least(end - start, F.lit(_BLOCK)))
    more = F.concat(head, F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
                    F.substring(F.coalesce(F.get(blocks, last), F.lit("")), F.lit(1), end % _BLOCK))
    return F.when(end <= start, "").when(first == last, head).otherwise(more)


def _cleaned(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                 s["kind"].alias("kind"), s["value"].alias("value"))))

    def replaced(x: Column) -> Column:
        blocks, ordered, ends = x["blocks"], x["ordered"], x["ends"]

        def piece(span: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            mark = (F.when(span["kind"] == "removed", "").when(span["kind"] != "generalised", F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
                    .when(span["value"].rlike("[0-9]"), "[NUMBER]").otherwise("[WORD]"))
            return F.when(span["start"] >= before, F.concat(_part(blocks, before, span["start"]), mark)).otherwise("")

        return F.concat(F.array_join(F.transform(ordered, piece), ""), _part(blocks, F.element_at(ends, -1), x["size"]))

    # Finding a character means counting from the start, so long texts are first cut into blocks.
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / _BLOCK).cast("int")),
                         lambda i: F.substring(text, i * _BLOCK + 1, F.lit(_BLOCK)))
    ends = _running(F.transform(ordered, lambda s: s["end"]), F.greatest)
    bound = F.array(F.struct(blocks.alias("blocks"), ordered.alias("ordered"), ends.alias("ends"), F.length(text).alias("size")))
    return F.when(F.size(spans) > 0, F.transform(bound, replaced)[0]).otherwise(text)


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data, and of the terms that reveal it, in every document."""
    found = protect(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
