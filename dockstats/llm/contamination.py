"""Find benchmark texts inside documents with a positional inverted index.

The index holds the postings (document, position) of the rarest terms of every
benchmark window, as these lists are the shortest. A posting minus the term's
place in its benchmark item gives an alignment of the item with the document.
The postings of a window's rarest terms are intersected: two of them must agree on
the alignment, give or take a few words, as after an inserted or missing word. The
text is then compared at the alignments left. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstats.session import fresh_dir

WINDOW = 13
RAREST = 3  # terms of each window that have postings
SLACK = 2  # words by which alignments of one passage may differ
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but digits and lower-case letters parts words.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def exact_words(text: Column) -> Column:
    """Words in which only A to Z were lower-cased; none for null."""
    return F.coalesce(F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN), ""), F.array().cast("array<string>"))


def _lower(text: Column) -> Column:
    """All letters in lower case. A capital sigma becomes one of two letters, which
    depends on its neighbours in the text; here they are one."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def loose_words(text: Column) -> Column:
    """As many words, but with all letters in lower case, which is faster. Equal
    exact words are equal here too."""
    return F.array_remove(F.split(_lower(text), _BETWEEN), "")


def _kept(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared folder and read back, so that their size is
    known when later joins are planned."""
    df.write.parquet(folder := fresh_dir(df.sparkSession, label))
    return df.sparkSession.read.parquet(folder)


def alignments(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Places where an item may lie in a document: ``doc_id``, ``item`` (number of
    the row in ``items``) and ``shift``, the document position of its first word.
    There one of a window's rarest terms stands in place, and another at most
    ``SLACK`` words off. ``items`` has ``item`` and ``words``. Every window that occurs
    is among them."""
    terms = items.select("item", F.posexplode(F.transform("words", _lower)).alias("at", "term"))
    vocabulary = _kept(terms.select("term").distinct(), "benchmark-terms")
    frequency = _kept(
        docs.select(F.explode(loose_words(F.col("text"))).alias("term")).join(vocabulary, "term").groupBy("term").count(),
        "term-counts",
    )
    # Each window's rarest terms. The last needs no alignments of its own: where two agree, one is an earlier one.
    first = F.explode(F.sequence(F.greatest(F.lit(0), F.col("at") - window + 1), F.least("at", F.greatest(F.lit(0), F.col("n") - window))))
    rarest = (
        terms.join(frequency, "term", "left")
        .join(items.select("item", F.size("words").alias("n")), "item")
        .select("item", "at", "term", F.coalesce("count", F.lit(0)).alias("count"), first.alias("window"))
        .groupBy("item", "window")
        .agg(F.slice(F.array_sort(F.collect_list(F.struct("count", "term", "at"))), 1, RAREST).alias("least"))
        .select("item", "least", F.explode(F.slice("least", 1, RAREST - 1)).alias("own"))
        .select("item", "own.term", "own.at", F.expr("filter(least, x -> x.at != own.at)").alias("others"))
        .groupBy("item", "term", "at")
        .agg(F.array_distinct(F.flatten(F.collect_set("others"))).alias("others"))
    )
    rarest = _kept(rarest, "rarest-terms")
    indexed = rarest.select("term").unionByName(rarest.select(F.explode("others.term").alias("term"))).distinct()
    postings = _kept(
        docs.select("doc_id", F.posexplode(loose_words(F.col("text"))).alias("position", "term")).join(_kept(indexed, "index-terms"), "term"),
        "postings",
    )
    tried = postings.join(rarest, "term").select("doc_id", "item", (F.col("position") - F.col("at")).alias("shift"), "others")
    # Positions are looked up by blocks, of which the places within reach touch two at most.
    block = lambda position: F.floor(position / (2 * SLACK + 1))
    wanted = tried.select("doc_id", "item", "shift", F.explode("others").alias("other")).select(
        "doc_id", "item", "shift", F.col("other.term").alias("term"), (F.col("shift") + F.col("other.at")).alias("place")
    )
    wanted = wanted.distinct().withColumn("block", F.explode(F.array_distinct(F.array(block(F.col("place") - SLACK), block(F.col("place") + SLACK)))))
    near = postings.withColumn("block", block(F.col("position"))).alias("p")
    met = wanted.alias("t").join(
        near,
        F.expr(f"t.doc_id = p.doc_id and t.term = p.term and t.block = p.block and abs(p.position - t.place) <= {SLACK}"),
        "left_semi",
    )
    alone = tried.where("size(others) = 0")  # items of one word
    return met.select("doc_id", "item", "shift").unionByName(alone.select("doc_id", "item", "shift")).distinct()


def may_be_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with ``listed``: true where ``doc_id`` is in ``ids``, and for about one
    other row in sixteen. Only bitmaps are sent to the tasks, two bytes for each id, so
    the texts stay where they are."""
    slots = 16 * max(1, ids.count())
    slot = lambda: F.pmod(F.xxhash64("doc_id"), F.lit(slots))
    bits = ids.groupBy(F.bitmap_bucket_number(slot()).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot())).alias("bits"))
    marked = docs.withColumn("bucket", F.bitmap_bucket_number(slot())).withColumn("bit", F.bitmap_bit_position(slot()))
    listed = F.expr("coalesce(getbit(cast(conv(hex(substring(bits, cast(bit div 8 as int) + 1, 1)), 16, 10) as int), cast(bit % 8 as int)) = 1, false)")
    return marked.join(F.broadcast(bits), "bucket", "left").select(*docs.columns, listed.alias("listed"))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document holds of the benchmark.

    A window is ``window`` consecutive words of an item, or all words of a shorter
    one. Returns per document ``n_words``, ``n_hit`` (words inside occurring
    windows), ``item_ids`` (items with such windows, as sorted text) and
    ``closest`` (the largest share of an item's words found at one alignment, 0 if
    none was tried; it shows near matches). There a word counts in place, or up to
    ``SLACK`` words off if a neighbour in the item is as far off. Null texts
    have no words, and items without words match nothing. Rows that repeat an id
    are each judged on their own text.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), exact_words(F.col("text")).alias("words"))
    items = _kept(items.where("size(words) > 0 and item_id is not null").distinct().withColumn("item", F.monotonically_increasing_id()), "items")
    docs = docs.select("doc_id", "text")
    tried = (
        alignments(docs, items, window)
        .join(items, "item")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "shift", F.col("words").alias("item"))).alias("tried"))
    )
    tried = _kept(tried, "alignments")
    # Lambda arguments keep the split words, which Spark would otherwise split anew at each use.
    starts = f"""filter(sequence(greatest(0, -t.shift), least(size(t.item), size(w) - t.shift) - least({window}, size(t.item))),
        s -> s >= 0 and s + t.shift >= 0 and s + t.shift + least({window}, size(t.item)) <= size(w) and s + least({window}, size(t.item)) <= size(t.item)
            and slice(w, s + t.shift + 1, least({window}, size(t.item))) = slice(t.item, s + 1, least({window}, size(t.item))))"""
    off = ", ".join(str(d) for d in sorted(range(-SLACK, SLACK + 1), key=abs))
    in_place = f"""size(filter(sequence(0, size(t.item) - 1), i -> exists(array({off}), d -> get(w, t.shift + i + d) = t.item[i]
        and (d = 0 or get(w, t.shift + i + d - 1) = get(t.item, i - 1) or get(w, t.shift + i + d + 1) = get(t.item, i + 1))))) / size(t.item)"""
    found = F.expr(
        f"""transform(array(words), w -> struct(size(w) as n_words, transform(coalesce(tried, array()), t -> struct(
            t.item_id as item_id, {in_place} as share, flatten(transform({starts},
                s -> sequence(s + t.shift, s + t.shift + least({window}, size(t.item)) - 1))) as hit)) as found))[0]"""
    )
    # Only documents with alignments need exact words; the others' are counted.
    words = F.when(F.col("tried").isNull(), loose_words(F.coalesce("text", F.lit("")))).otherwise(exact_words(F.col("text")))
    # Most documents have none, and their texts need not be shuffled.
    marked = may_be_among(docs, tried.select("doc_id"))
    rest = marked.where("not listed").withColumn("tried", F.lit(None).cast(tried.schema["tried"].dataType))
    joined = marked.where("listed").join(tried, "doc_id", "left").unionByName(rest)
    judged = joined.select("doc_id", "tried", words.alias("words")).select("doc_id", found.alias("f"))
    return judged.select(
        "doc_id",
        F.col("f.n_words").cast("long").alias("n_words"),
        F.expr("size(array_distinct(flatten(f.found.hit)))").cast("long").alias("n_hit"),
        F.expr("array_sort(array_distinct(filter(f.found, x -> size(x.hit) > 0).item_id))").alias("item_ids"),
        F.expr("coalesce(array_max(f.found.share), 0D)").alias("closest"),
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document its hits, a digest of the items hit, and whether it counts as
    contaminated: at least one word in twenty lies in a benchmark window."""
    return find_benchmark_text(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated"),
        "closest",
    )
