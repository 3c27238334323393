"""Finding personal data by form, and by the words that stand beside it.

E-mail and IP addresses, card numbers and telephone numbers are recognised by their form. They are the seeds of a
search for identifiers of other forms: the word before or after a seed is a pattern. Patterns and the identifiers they
stand beside make a graph. A pattern is trusted as far as its word stands beside known identifiers and nothing else, and
an identifier as far as trusted patterns point to it. Whatever is trusted enough counts as known in the next turn, and
the search ends when a turn finds nothing new.

All of it is DataFrame operations. Only what has a digit or an at sign leaves the texts; matches become rows, whose
places follow from the lengths of what lies between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.components import look_up
from bourse.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)  # the kind of what has a digit or an at sign, until a pattern names it
# Each finds the leftmost matches that don't overlap. Possessive runs, which start where a run can start, keep the time
# in proportion to the text: a part of a run can't match where the whole run didn't.
_LOCAL = r"[A-Za-z0-9._%+-]"
FORMS = (
    rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    r"\+[0-9][ ().0-9-]+[0-9]",
    r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+",
)
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_EDGE = r"[^\p{L}\p{N}+]*"  # punctuation around an identifier
DIGITS = 5  # an identifier of another form has at least so many, or an at sign
NEAR = 40  # characters beside a match in which its neighbouring word is looked for
SUPPORT = 3  # known identifiers that a pattern must stand beside at least
TRUST_PATTERN, TRUST_IDENTIFIER = 0.5, 0.6


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match is what its form promises."""
    count = F.length(_digits(value))
    return (
        F.when(kind == 0, value.isNotNull())
        .when(kind == 1, value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(kind == 2, F.call_function("luhn_check", _digits(value)))
        .when(kind == 3, count.between(10, 15))
        .when(kind == OTHER, (count >= DIGITS) | value.contains("@"))
    )


def find_forms(docs: DataFrame) -> DataFrame:
    """Matches in the texts of ``docs`` (doc_id, text): row, doc_id, kind, start, end, value, before, after.

    ``row`` numbers the documents; one without matches has one row without a kind. ``before`` and ``after`` are the
    neighbouring words in small letters. What overlaps a match of a narrower form has none of kind OTHER.
    """
    text = F.col("text")

    def matches(kind: int, form: str) -> Column:
        # What lies between matches is one more than there are matches; the last has no value.
        both = F.arrays_zip(F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("value"), F.split(text, form, -1).alias("gap"))
        return F.transform(
            F.filter(both, lambda m, i: m["value"].isNotNull() | (i > 0)),
            lambda m, i: F.struct(
                F.lit(kind).alias("kind"), i.alias("place"), m["value"].alias("value"), F.length(m["gap"]).alias("gap"),
                F.substring(m["gap"], 1, NEAR).alias("head"), F.right(m["gap"], F.lit(NEAR)).alias("tail"),
            ),
        )

    found = F.when(text.rlike("[0-9@]"), F.concat(*[matches(k, f) for k, f in enumerate(FORMS)]))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("row", "doc_id", F.explode_outer(found).alias("m"))
    rows = rows.select("row", "doc_id", "m.*").repartition("row")  # for all windows, and for what is gathered by document

    order = Window.partitionBy("row", "kind").orderBy("place")
    length = F.coalesce(F.length("value"), F.lit(0))
    lead, trail = (F.when(F.col("kind") == OTHER, F.length(F.regexp_extract("value", p, 0))).otherwise(0) for p in (f"^{_EDGE}", f"{_EDGE}$"))
    inner = F.col("value").substr(lead + 1, F.greatest(length - lead - trail, F.lit(0)))
    rows = rows.select(
        "row", "doc_id", "kind", F.when(F.col("kind") == OTHER, inner).otherwise(F.col("value")).alias("value"),
        F.sum(F.col("gap") + length).over(order).alias("last"), length.alias("length"), lead.alias("lead"), trail.alias("trail"),
        F.lower(F.regexp_extract("tail", r"(?<!\p{L})(\p{L}++)[^\p{L}]*+$", 1)).alias("before"),
        F.lower(F.regexp_extract(F.lead("head").over(order), r"^[^\p{L}]*+(\p{L}++)", 1)).alias("after"),
    )
    rows = rows.withColumns({
        "kind": F.when(_valid(F.col("kind"), F.col("value")), F.col("kind")),
        "start": F.col("last") - F.col("length") + F.col("lead"), "end": F.col("last") - F.col("trail"),
    })
    narrow = F.col("kind") < OTHER
    by_start = Window.partitionBy("row").orderBy("start")
    before = F.max(F.when(narrow, F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    later = F.min(F.when(narrow, F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing))
    free = F.coalesce(before <= F.col("start"), F.lit(True)) & F.coalesce(later >= F.col("end"), F.lit(True))
    return rows.select("row", "doc_id", F.when(narrow | free, F.col("kind")).alias("kind"), "start", "end", "value", "before", "after")


def trusted_identifiers(found: DataFrame, docs: DataFrame) -> DataFrame:
    """(value, named): identifiers of kind OTHER in ``found`` that patterns name, and the kind they name them."""
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("word")) for s in ("before", "after")])
    edges = found.where("kind is not null").select("kind", "value", F.explode(sides).alias("p")).where("p.word <> ''")
    edges = edges.groupBy("p.side", "p.word", "kind", "value").agg(F.count("*").alias("times"))
    # A word that mostly stands beside other words can't be trusted, whatever is known, nor can one beside few identifiers.
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).groupBy(F.xxhash64("word").alias("key"))
    beside = edges.groupBy("side", "word").agg(F.sum("times").alias("times"), F.count("*").alias("values"))
    beside = beside.where(F.col("values") >= SUPPORT).withColumn("key", F.xxhash64("word"))
    total = beside.join(words.agg(F.count("*").alias("total")), "key").where(F.col("times") >= TRUST_PATTERN * F.col("total"))
    total = total.select(F.xxhash64("side", "word").alias("pattern"), "total", F.col("values").alias("_rows")).checkpoint()
    edges = edges.select(F.xxhash64("side", "word").alias("pattern"), "kind", "value", "times")
    edges = look_up(edges, total, "pattern", total.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]).checkpoint()

    unnamed = edges.where(F.col("kind") == OTHER).drop("kind")
    seeds = edges.where(F.col("kind") < OTHER).select("pattern", "total", "times", F.col("kind").alias("named"))
    trusted, count = None, 0
    while True:
        known = seeds
        if trusted is not None:
            known = seeds.unionByName(unnamed.join(trusted, "value").select(*seeds.columns))
        trust = F.sum("times") / F.first("total")
        patterns = known.groupBy("pattern", "named").agg(trust.alias("trust"), F.count("*").alias("_known"))
        patterns = patterns.where((F.col("trust") >= TRUST_PATTERN) & (F.col("_known") >= SUPPORT)).drop("_known")
        # Each pattern leaves a doubt; an identifier's doubts are multiplied.
        doubt = F.sum(F.log(1.01 - F.least("trust", F.lit(1.0))))
        named = unnamed.join(patterns, "pattern").groupBy("value", "named").agg(doubt.alias("doubt"))
        best = named.groupBy("value").agg(F.min(F.struct("doubt", "named")).alias("best"))
        best = best.where(1 - F.exp("best.doubt") >= TRUST_IDENTIFIER).select("value", "best.named")
        if trusted is not None:  # what is known stays known
            best = trusted.unionByName(best.join(trusted, "value", "left_anti"))
        trusted = best.checkpoint()
        before, count = count, trusted.count()
        if count == before:
            return trusted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and found, an array of (start, kind, end, value, seed) by start, then kind.

    Places count characters, end exclusive; ``kind`` is an index of KINDS, and ``seed`` is false where only patterns tell.
    Null and empty texts have none; repeated rows are searched each; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = find_forms(docs).checkpoint()
    named = trusted_identifiers(found, docs)
    often = found.where(F.col("kind") == OTHER).join(named.select("value"), "value", "left_semi").groupBy("value").agg(F.count("*").alias("_rows"))
    others = found.where(F.col("kind") == OTHER)
    others = look_up(others, named.join(often, "value"), "value", others.count())
    spans = found.withColumn("named", F.when(F.col("kind") < OTHER, F.col("kind"))).unionByName(others.select(*found.columns, "named"))
    span = F.struct("start", F.col("named").alias("kind"), "end", "value", (F.col("kind") < OTHER).alias("seed"))
    rows = spans.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.when(F.col("named").isNotNull(), span))).alias("found"))
    return rows.select("doc_id", "found")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's personal data: counts of the four forms, a digest of their places, and all places."""
    rows = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))

    def listed(found: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    seeds = F.filter("found", lambda s: s["seed"])
    kinds = F.transform(seeds, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return rows.select("doc_id", *counts, F.sha2(listed(seeds), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
