"""Repeated and nearly repeated lines, found by a segment-partition edit-distance join.

Two lines at most ``edits`` insertions, deletions or replacements apart, cut into ``edits + 1``
segments, share at least one segment unchanged, near the same place. So each distinct line is
indexed under its segments and looked up under the substrings that could be segments of an equally
long or shorter line. Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmeld.llm.components import connected_components
from gridmeld.session import scratch_path, staged
from gridmeld.sources.tables import read_table

MAX_EDITS = 2
MIN_CHARS = 20  # for all edits; each halving of the length allows one edit less
SKETCH_LETTERS = "etaoinshrdlucmpwfgybvk"


def substring_keys(line: Column, size: Column, edits: int = MAX_EDITS) -> Column:
    """Keys of the line's own segments and of its substrings that may be segments elsewhere.

    In a line shorter by ``less`` characters, segment ``i`` may only be shifted as far as the edits
    before it and the edits after it can explain. ``size`` is the line's number of characters.
    The lowest bit of a key tells the line's own segments (1) from the substrings looked up (0).
    """
    parts, keys = edits + 1, []
    for less in range(parts):
        other = size - less
        base, longer = F.floor(other / parts).cast("int"), other % parts  # the last segments take one more
        for i in range(parts):
            start = base * i + F.greatest(F.lit(0), longer + (i - parts)) + 1
            width = base + (longer >= parts - i).cast("int")
            for shift in range(max(-i, less - (edits - i)), min(i, less + (edits - i)) + 1):
                found = F.xxhash64(F.lit(i), other, F.substring(line, start + shift, width))
                keys.append(found.bitwiseOR(F.lit(1)) if less == shift == 0 else found.bitwiseAND(F.lit(-2)))
    return F.array(*keys)


def letter_parity(line: Column) -> Column:
    """A bit for each of some letters: whether it occurs an odd number of times. An edit changes two at most."""
    bits = F.lit(0)
    for k, letter in enumerate(SKETCH_LETTERS):
        odd = (F.char_length(line) - F.char_length(F.replace(line, F.lit(letter), F.lit("")))) % 2
        bits = bits.bitwiseOR(F.shiftleft(odd, k))
    return bits


def within_edits(a: Column, b: Column, edits: int = MAX_EDITS) -> Column:
    """Whether two lines are at most ``edits`` apart, by a bit-parallel walk along the diagonals.

    ``a`` and ``b`` are arrays of characters. After each character of ``a``, group ``d`` of bits
    tells how far into ``b`` one can be after ``d`` edits: bit ``k`` stands for ``k - edits``
    characters further than in ``a``. One step moves the whole band.
    """
    width = 2 * edits + 1
    band = (1 << width) - 1

    def matches(letter: Column, i: Column) -> Column:
        same = F.lit(0)
        for k in range(width):
            met = F.coalesce(F.get(b, i + (k - edits)) == letter, F.lit(False))
            same = same.bitwiseOR(met.cast("int") * (1 << k))
        return same

    def step(state: Column, same: Column) -> Column:
        fewer, moved, packed = None, None, F.lit(0).cast("long")
        for d in range(edits + 1):
            now = F.shiftright(state, d * width).bitwiseAND(F.lit(band).cast("long"))
            after = now.bitwiseAND(same.cast("long"))
            if d:
                inserted = F.shiftleft(moved, 1).bitwiseAND(F.lit(band).cast("long"))
                after = after.bitwiseOR(fewer).bitwiseOR(F.shiftright(fewer, 1)).bitwiseOR(inserted)
            packed = packed.bitwiseOR(F.shiftleft(after, d * width))
            fewer, moved = now, after
        return packed

    start = sum(((1 << (d + 1)) - 1) << (edits + d * width) for d in range(edits + 1))
    end = F.aggregate(F.transform(a, matches), F.lit(start).cast("long"), step)
    last = F.size(b) - F.size(a) + edits
    reached = F.call_function("shiftright", end, last + edits * width) % 2
    return last.between(0, width - 1) & (reached == 1)


def staged_in_buckets(df: DataFrame, column: str) -> DataFrame:
    """``df`` written to the shared scratch folder, so that joins and groups on ``column`` leave it in place.

    There is a bucket for each shuffle partition: after an aggregate by ``column`` each task's rows
    are in the right buckets already. Only the catalog knows buckets, so the table has a name for a moment.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "buckets")
    name = "lines_" + path[-32:]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, column).option("path", path).option("compression", "zstd").saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay
    return table


def similar_lines(lines: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(a, b) for all pairs of different lines at most ``edits`` apart, from distinct (line_id, line, size)."""
    long = lines.where(F.col("size") >= max(min_chars, edits + 1))
    key = Window.partitionBy("key")
    shared = staged(
        long.select("line_id", F.explode(substring_keys(F.col("line"), F.col("size"), edits)).alias("key"))
        .select(F.pmod("key", F.lit(2)).alias("own"), F.shiftright("key", 1).alias("key"), "line_id")
        .withColumns({"low": F.min("line_id").over(key), "high": F.max("line_id").over(key)})
        .where("low < high")
        .groupBy("key", "line_id")
        .agg(F.max("own").alias("own")),
        "line-keys",
    )
    # Few lines share a key with another one: from here on, only these and their texts are moved.
    matched = staged(
        long.join(shared.select("line_id").distinct(), "line_id", "left_semi").select(
            "line_id", "line", "size", letter_parity(F.col("line")).alias("odd")
        ),
        "matched-lines",
    )
    one = shared.join(matched.drop("line"), "line_id").select("key", F.col("line_id").alias("a"), "own", "size", "odd")
    two = one.toDF("key", "b", "other_own", "other_size", "other_odd")
    close = (F.col("own") + F.col("other_own") > 0) & (F.abs(F.col("size") - F.col("other_size")) <= edits) & (
        F.bit_count(F.col("odd").bitwiseXOR(F.col("other_odd"))) <= 2 * edits
    )
    pairs = one.join(two, (one["key"] == two["key"]) & (F.col("a") < F.col("b")) & close).select("a", "b").distinct()
    text = matched.select("line_id", "line")
    pairs = pairs.join(text.toDF("a", "line_a"), "a").join(text.toDF("b", "line_b"), "b")
    # The one-element array makes Spark split each line once, not once per character.
    letters = F.array(F.struct(F.split("line_a", "").alias("a"), F.split("line_b", "").alias("b")))
    return pairs.where(F.exists(letters, lambda x: within_edits(x["a"], x["b"], edits))).select("a", "b")


def linked_lines(lines: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(a, b) for all pairs of different lines as far apart as the shorter one's length allows.

    That is ``edits`` from ``min_chars`` characters, one less from half of them, and so on: by
    default two edits from 20 characters and one from 10. Shorter lines only match exactly.
    """
    pairs = similar_lines(lines, edits, min_chars)
    for fewer in range(1, edits):
        allowed, below = edits - fewer, min_chars >> (fewer - 1)
        short = lines.where(F.col("size") < below + allowed)  # the longer line of a pair may reach past the limit
        pairs = pairs.union(similar_lines(short, allowed, min_chars >> fewer))
    return pairs.distinct()


def line_classes(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per line of every document, with the class of equal and similar lines it is in.

    Columns: ``doc_id``, ``line_no`` (from 0), ``class_doc_id`` and ``class_line_no`` (the first line
    of the class by document id and line number), ``copies`` (equal lines, itself included),
    ``n_links`` (different lines that ``linked_lines`` finds similar) and ``is_first``. White space around a line
    does not count. Blank lines are always first. Null texts have no lines; other columns are
    ignored. Lines are told apart by a 64-bit hash.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).select(
        "doc_id", "line_no", F.trim("line", F.lit(" \t\r")).alias("line")
    )
    lines = lines.withColumn("line_id", F.xxhash64("line"))
    where = F.struct("doc_id", "line_no")
    distinct = staged_in_buckets(
        lines.where("line != ''")
        .groupBy("line_id")
        .agg(F.min(where).alias("first"), F.count("*").alias("copies"), F.first("line").alias("line"))
        .withColumn("size", F.char_length("line")),
        "line_id",
    )
    links = staged(linked_lines(distinct.select("line_id", "line", "size"), edits, min_chars), "line-links")
    degree = links.select("a").union(links.select("b")).groupBy("a").agg(F.count("*").alias("n_links"))
    known = distinct.drop("line", "size")
    linked = connected_components(links).join(degree, F.col("node") == F.col("a")).join(known, F.col("node") == F.col("line_id"))
    first = linked.groupBy("component").agg(F.min("first").alias("first"))
    linked = linked.drop("first").join(first, "component").select("line_id", "first", "copies", "n_links")
    equal = known.where("copies > 1").join(linked, "line_id", "left_anti").withColumn("n_links", F.lit(0).cast("long"))
    classes = equal.select(linked.columns).union(linked)
    first = F.coalesce("first", where)
    return lines.drop("line").join(classes, "line_id", "left").select(
        "doc_id",
        "line_no",
        first["doc_id"].alias("class_doc_id"),
        first["line_no"].alias("class_line_no"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("copies"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        first.eqNullSafe(where).alias("is_first"),
    )


def drop_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with only the first line of every class left in the texts.

    Documents that lose all their lines go. ``n_chars``, where present, is counted anew for changed
    texts. Null texts, blank lines and all other columns stay as they are. Rows with the same id and
    text are one document and keep the same lines; null ids come first.
    """
    document = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id")
    flags = (
        line_classes(docs.select(document, "text"), edits, min_chars)
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.struct("line_no", "is_first"))).alias("lines"), F.min("is_first").alias("whole"))
        .where("not whole")
        .select("doc_id", F.col("lines.is_first").alias("stays"))
    )
    text = F.col("row.text")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: F.get("stays", i)), "\n")
    joined = docs.select(document, F.struct("*").alias("row")).join(flags, "doc_id", "left").select(
        "row", F.col("stays").isNotNull().alias("changed"), F.when(F.col("stays").isNull(), text).otherwise(left).alias("left")
    )
    new = {"text": F.col("left"), "n_chars": F.char_length("left").cast("long")}
    return joined.where("not changed or trim(left) != ''").select(
        *(
            F.when(F.col("changed"), new[x]).otherwise(F.col("row")[x]).alias(x) if x in new else F.col("row")[x].alias(x)
            for x in docs.columns
        )
    )


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every document with its class of equal and similar lines."""
    return line_classes(read_table(spark, root, "documents"))
