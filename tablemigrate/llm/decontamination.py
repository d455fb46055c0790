"""Find benchmark items in documents, also with other numbers, names or units in them.

Texts become templates: numbers, units and names give way to typed placeholders.  Windows of
five template words are hashed and joined with those of the benchmark.  A window of placeholders only
is alike everywhere, so it is hashed by what they stand for.  An item counts as leaked if a
document holds at least half of its windows, and if what stands in for each of its values is
the same throughout, as it is in a question with new parameters.

Windows may match in several places: in a series, crosswise, or because a document has an
item in two versions.  So each window of an item counts only where most others match at the
same distance, and one place or the whole document must meet both conditions.

A long unbroken run of an item's own words is a leak whatever its share of the item.  Items
shorter than a window are looked for with windows of their own length.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemigrate.llm.joins import counted
from tablemigrate.llm.storage import new_folder
from tablemigrate.session import cut_lineage

WINDOW = 5
LEAST_COVERAGE = 0.5
LEAST_CONSISTENT = 0.5
#: Words that count as a leak if they stand in a document unchanged and in one piece.
LONG_RUN = 50
#: Words that may be added to or missing from an item within one place.
DRIFT = 16
#: The place that is the whole document.
EVERYWHERE = 1 << 40
#: Units of measure and currencies, in lower case.
UNITS = (
    "mm cm km mg kg lb oz ml kb mb gb tb hz khz mhz ghz kw kwh mph kmh "
    "meter meters metre metres kilometer kilometers kilometre kilometres mile miles inch inches foot feet yard yards "
    "gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "percent degree degrees dollar dollars euro euros cent cents usd eur gbp"
).split()
#: Put before words that may be names: all that are capitalised.
NAME = "\x01"
PLACEHOLDERS = ("<name>", "<number>", "<unit>")


def words_of(text: str, plain: bool = False) -> Column:
    """The words of a text in lower case; ``NAME`` stands before those that may be names.

    With ``plain``, the first word of a sentence is none.  A number is one word, whatever
    points and commas it has.
    """
    marked = F.regexp_replace(text, r"[.,](?<=\p{N}[.,])(?=\p{N})", "")
    marked = F.regexp_replace(marked, r"(?<![\p{L}\p{N}\p{M}])(?=\p{Lu}\p{Ll})", NAME)
    if plain:
        marked = F.regexp_replace(marked, rf"(^|[.!?]\s+){NAME}", "$1")
    return F.filter(F.split(F.lower(marked), rf"[^\p{{L}}\p{{N}}\p{{M}}{NAME}]+"), lambda w: w != "")


def windows(text: str, key: str, rows: DataFrame, short: Iterable[int] = (), values: bool = True, plain: bool = False) -> DataFrame:
    """``key`` and, for each window of its template, ``at``, ``template`` (a hash) and, if asked
    for, ``values`` (hashes of what its placeholders stand for).

    A text with fewer words than a window is one window; one without words has none.
    Windows of the lengths ``short`` are added.
    """
    hides = lambda w: (w < "a") | w.isin(UNITS)

    def slot(word: Column) -> Column:
        kind = F.when(F.substring(word, 1, 1) == NAME, F.lit("<name>")).otherwise(F.lit("<number>"))
        return F.when(word < "a", kind).when(word.isin(UNITS), F.lit("<unit>")).otherwise(word)

    coded = rows.select(F.col(key).alias(key), words_of(text, plain).alias("words")).withColumn(
        "marks", F.transform("words", lambda w: F.xxhash64(slot(w)))
    )
    if values:
        hidden = lambda w: F.when(hides(w), F.xxhash64(F.ltrim(w, F.lit(NAME)))).otherwise(0)
        coded = coded.withColumn("hidden", F.transform("words", hidden))
    size = F.size("marks")

    def window(i: Column, length: int = WINDOW) -> Column:
        parts = [F.get("marks", i + k) for k in range(length)]
        # The first word mostly settles that a window has more than placeholders.
        empty = [F.coalesce(p.isin(*(F.xxhash64(F.lit(x)) for x in PLACEHOLDERS)), F.lit(True)) for p in parts]
        told = F.xxhash64(F.transform(F.slice("words", i + 1, length), lambda w: F.ltrim(w, F.lit(NAME))))
        template = F.when(reduce(and_, empty), told).otherwise(F.xxhash64(*parts))
        shown = [F.slice("hidden", i + 1, length).alias("values")] if values else []
        return F.struct(i.alias("at"), template.alias("template"), *shown)

    every = F.transform(F.sequence(F.lit(0), F.greatest(size - WINDOW, F.lit(0))), lambda i: window(i))
    for length in short:
        more = F.transform(F.sequence(F.lit(0), size - length), lambda i: window(i, length))
        every = F.concat(every, F.when(size > length, more).otherwise(F.array()))
    return coded.where(size > 0).select(key, F.explode(every).alias("window")).select(key, "window.*")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (``doc_id``, ``text``) that hold items (``item_id``, ``text``) of a benchmark.

    One row for each document and item: ``coverage`` (share of the item's windows),
    ``first_word`` and ``last_word`` (of the document, from 0), ``slots`` (distinct values
    that the item's placeholders stand for) and ``changed`` (those with another value here).
    Of several places, the one with most of the item is given.
    Rows with NULL keys or texts, or without words, match nothing; repeated rows count once.
    """
    pair = ["doc_id", "item_id"]
    items = benchmark.where("item_id is not null").select("item_id", "text")
    length = F.size(words_of("text"))
    short = items.where((length > 0) & (length < WINDOW))
    lengths = sorted(row[0] for row in short.select(length).distinct().collect())
    # The first word of a sentence may be a name or not, so items are known by both templates.
    sought = counted(windows("text", "item_id", items).union(windows("text", "item_id", items, plain=True)).distinct())
    sizes = sought.groupBy("item_id").agg(F.countDistinct("at").alias("windows"))
    widths = items.groupBy("item_id").agg(F.least(F.max(length), F.lit(WINDOW)).alias("width"))
    sizes = sizes.join(widths, "item_id")
    theirs = sought.select("item_id", "template", F.col("at").alias("item_at"), F.col("values").alias("item_values"))
    docs = docs.where("doc_id is not null").select("doc_id", "text")

    enough = F.col("found") >= LEAST_COVERAGE * F.col("windows")
    run = LONG_RUN - WINDOW + 1  # windows
    met = windows("text", "doc_id", docs, lengths, values=False).join(theirs.drop("item_values").distinct(), "template")
    covered = met.groupBy(pair).agg(F.countDistinct("item_at").alias("found"))
    covered = counted(covered.join(counted(sizes), "item_id").where(enough | (F.col("found") >= run)).select(*pair, "windows", "width"))
    # Few documents come this far, and only theirs are looked at in full.
    some = docs.join(counted(covered.select("doc_id").distinct()), "doc_id", "left_semi")
    hits = cut_lineage(windows("text", "doc_id", some, lengths).join(theirs, "template"))

    values = F.filter(F.arrays_zip("item_values", "values"), lambda p: p["item_values"] != 0)
    same = F.coalesce(F.forall("pairs", lambda p: p["item_values"] == p["values"]), F.lit(True))
    line = Window.partitionBy(*pair, "shift")
    alike = Window.partitionBy(*pair, "shift", "same")
    aligned = (
        hits.join(covered, pair)
        .select(*pair, "windows", "width", "item_at", "at", (F.col("at") - F.col("item_at")).alias("shift"), values.alias("pairs"))
        .distinct()
        .withColumn("same", same)
        .withColumn("run", F.col("item_at") - F.dense_rank().over(alike.orderBy("item_at")))
        .withColumn("long", F.col("same") & (F.count("*").over(Window.partitionBy(*pair, "shift", "same", "run")) >= run))
        .withColumn("strength", F.struct("long", F.count("*").over(line), F.count_if("same").over(line), "shift"))
    )
    # Two overlapping ranges of distances hold all that lie close together.
    near = F.floor(F.col("shift") / DRIFT)
    place = [*pair, "place"]
    chosen = (
        aligned.withColumn("place", F.explode(F.array(near, near + 1, F.lit(EVERYWHERE))))
        .groupBy(*place, "windows", "width", "item_at")
        .agg(F.max_by(F.struct("at", "pairs", "long"), "strength").alias("hit"))
        .select(*place, "windows", "width", "hit.*")
    )
    places = chosen.groupBy(*place, "windows", "width").agg(
        F.count("*").alias("found"),
        F.max("long").alias("long"),
        F.min("at").alias("first_word"),
        (F.max("at") + F.col("width") - 1).alias("last_word"),
    )
    slots = (
        chosen.select(*place, F.explode("pairs").alias("pair"))
        .groupBy(*place, F.col("pair.item_values").alias("value"))
        .agg(F.min("pair.values").alias("least"), F.max("pair.values").alias("most"))
        .groupBy(place)
        .agg(
            F.count("*").alias("slots"),
            F.count_if(F.col("least") == F.col("most")).alias("consistent"),
            F.count_if((F.col("least") != F.col("value")) | (F.col("most") != F.col("value"))).alias("changed"),
        )
    )
    found = (
        places.join(slots, place, "left")
        .where(F.col("long") | enough & F.expr("slots is null or consistent >= slots * %s" % LEAST_CONSISTENT))
        .select(
            *pair,
            (F.col("found") / F.col("windows")).alias("coverage"),
            "first_word",
            "last_word",
            F.coalesce("slots", F.lit(0)).alias("slots"),
            F.coalesce("changed", F.lit(0)).alias("changed"),
        )
    )
    best = F.struct("coverage", -F.col("changed"), F.col("first_word") - F.col("last_word"), -F.col("first_word"))
    row = F.struct("coverage", "first_word", "last_word", "slots", "changed")
    return found.groupBy(pair).agg(F.max_by(row, best).alias("row")).select(*pair, "row.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose own text holds no item, whatever their ``doc_id``."""
    folder = new_folder(docs.sparkSession, "numbered")
    # Stored, as numbers may change when rows are computed again.
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = docs.sparkSession.read.parquet(folder)
    leaks = find_leaks(numbered.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    dropped = counted(leaks.select(F.col("doc_id").alias("_row")).distinct())
    return numbered.join(dropped, "_row", "left_anti").select(docs.columns)


def leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with place, coverage and changed parameters."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
