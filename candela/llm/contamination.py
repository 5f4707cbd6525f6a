"""Benchmark passages in a corpus, found through a positional inverted index.

The index stores where each benchmark word stands in each document. A phrase
is looked up from its rarest words: each posting, shifted by the word's place in the phrase,
names a possible start, and starts that all lists share are checked word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.tables import documents, packed, stored

WINDOW = 13
#: Posting lists that are intersected before the word-by-word check: those of a phrase's rarest words.
LISTS = 3
#: Share of a document's words in benchmark phrases, as 1 in so many, from which it is contaminated.
TOLERATED = 20
#: Largest table that is sent to every task; beyond it, joins shuffle.
SENT_ROWS = 500_000

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case. The first and last may be empty."""
    ascii_only = F.length(text) == F.octet_length(text)
    low = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _SMALL))
    return F.split(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sent(df: DataFrame) -> DataFrame:
    """`df` marked for broadcast if it is small enough."""
    return F.broadcast(df) if df.limit(SENT_ROWS + 1).count() <= SENT_ROWS else df


def benchmark_phrases(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(phrase, words, items): every run of `window` words of an item, or all its words if it has fewer."""
    words = items.select("item_id", F.array_remove(split_words(F.col("text")), "").alias("all")).filter("size(all) > 0")
    return (words.select("item_id", F.explode(F.expr(
                f"transform(sequence(1, greatest(1, size(all) - {window - 1})), i -> slice(all, i, {window}))"))
                .alias("words"))
            .groupBy(F.xxhash64("words").alias("phrase"))
            .agg(F.first("words").alias("words"), F.collect_set(F.col("item_id").cast("string")).alias("items")))


def word_index(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Postings (word, doc, place) of the given words in all texts of `docs` (doc, text)."""
    return (docs.select("doc", F.posexplode(split_words(F.col("text"))).alias("place", "word"))
            .join(sent(words), "word"))


def phrase_matches(index: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """(doc, phrase, start) where all of a phrase's rarest words stand at their places, give or take `slack` words.

    Without slack these are the only places where the whole phrase can be;
    with it, they are proximity matches.
    """
    often = index.groupBy("word").agg(F.count(F.lit(1)).alias("often"))
    placed = phrases.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    rarest = Window.partitionBy("phrase").orderBy("often", "offset")
    lists = (placed.join(often, "word")
             .withColumn("rank", F.row_number().over(rarest))
             .withColumn("present", F.count(F.lit(1)).over(Window.partitionBy("phrase")))
             .filter((F.col("present") == F.col("length")) & (F.col("rank") <= LISTS))
             .select("word", "phrase", "offset", "rank", F.least("length", F.lit(LISTS)).alias("lists")))
    starts = index.join(sent(stored(lists, "lists")), "word").withColumn("start", F.col("place") - F.col("offset"))
    if slack:
        starts = starts.withColumn("start", F.explode(F.sequence(F.col("start") - slack, "start")))
    # One bit for each list: rows that repeat a document repeat its postings, which must not count twice.
    return (starts.groupBy("phrase", "doc", "start")
            .agg(F.expr("bit_count(bit_or(shiftleft(1, rank)))").alias("n"), F.max("lists").alias("lists"))
            .filter("n = lists and start >= 0").select("doc", "phrase", "start"))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to every row of `docs`: n_words, n_hit, n_items, items_sha256 and contaminated.

    A word is hit if it lies in a run of `window` words that also stands in an
    item. n_items counts the items with such runs and items_sha256 is the
    digest of their sorted, comma-joined ids. A document is contaminated if a
    twentieth of its words or more are hit. Null and empty texts have no words;
    items without words match nothing. Columns with these names are replaced.
    """
    added = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    rows = docs.select(F.xxhash64("doc_id", "text").alias("_doc"), packed(docs, added))
    phrases = stored(benchmark_phrases(items, window), "phrases")
    vocabulary = phrases.select(F.explode("words").alias("word")).distinct()
    index = stored(word_index(rows.select(F.col("_doc").alias("doc"), F.col("row.text").alias("text")), vocabulary), "postings")
    of_phrase = phrases.select("phrase", F.size("words").alias("length"), "items")
    found = (phrase_matches(index, phrases).distinct().join(sent(of_phrase), "phrase")
             .groupBy(F.col("doc").alias("_of"))
             .agg(F.sort_array(F.collect_list(F.struct("start", "length", "phrase", "items"))).alias("_found")))
    return (rows.join(found, F.col("_doc") == F.col("_of"), "left")
            .withColumn("_words", split_words(F.coalesce("row.text", F.lit(""))))
            .withColumn("_hits", F.expr("""filter(coalesce(_found, array()),
                h -> xxhash64(slice(_words, h.start + 1, h.length)) = h.phrase)"""))
            .withColumn("n_words", F.expr("""cast(size(_words) - if(_words[0] = '', 1, 0)
                - if(size(_words) > 1 and element_at(_words, -1) = '', 1, 0) as bigint)"""))
            .withColumn("n_hit", F.expr("""aggregate(_hits, named_struct('past', 0, 'n', 0L), (a, h) -> named_struct(
                'past', greatest(a.past, h.start + h.length),
                'n', a.n + greatest(0, h.start + h.length - greatest(a.past, h.start))), a -> a.n)"""))
            .withColumn("_items", F.expr("array_sort(array_distinct(flatten(transform(_hits, h -> h.items))))"))
            .withColumn("n_items", F.size("_items").cast("long"))
            .withColumn("items_sha256", F.sha2(F.array_join("_items", ","), 256))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (TOLERATED * F.col("n_hit") >= F.col("n_words")))
            .select("row.*", *added))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark contamination of every document."""
    return contamination(documents(spark, root).select("doc_id", "text"),
                         spark.read.parquet(f"{root}/benchmark.parquet")).drop("text")
