"""Documents that hold passages of benchmark items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.llm.tables import stored

#: Words of a window, and of the shingles by which windows are looked up.
WINDOW, SHINGLE = 13, 3
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of any other character beyond ASCII, A-Z lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, NOT_A_WORD), "")


def _shingle(words: Column, place: Column, size: int) -> Column:
    return F.xxhash64(*(F.get(words, place + i) for i in range(size)))


def _windows(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """Every window of 13 words of each item, or the whole of a shorter item."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), words(F.col(text)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)))
    return items.select("item", F.explode(F.transform(starts, lambda s: F.slice("words", s + 1, WINDOW))).alias("window")).distinct()


def _shingles(words: str, sizes: list[int]) -> Column:
    """(place, shingle) at every place of a word array, for each shingle size."""
    none = F.array().cast("array<struct<place:int,shingle:bigint>>")

    def of(size: int) -> Column:
        places = F.sequence(F.lit(0), F.size(words) - size)
        return F.when(F.size(words) >= size, F.transform(places, lambda p: F.struct(p.alias("place"), _shingle(F.col(words), p, size).alias("shingle")))).otherwise(none)

    return F.concat(none, *map(of, sizes))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Count the words of each document that lie in a passage of a benchmark item.

    A passage is an occurrence of 13 consecutive item words, or of a whole shorter item.
    Equal windows share all their shingles, so each window is looked up by one: the one
    rarest in the documents. Where that occurs, its place in the window bounds the
    passage, whose words are then compared.

    Returns (key, n_words, n_hit, items, contaminated) for every row: items are the sorted
    distinct item ids as text; contaminated means that at least a twentieth of the words,
    and not none, are hit. Null texts have no words. Items with a null id are left out, and
    rows of documents with the same key are judged each by its own text.
    """
    windows = _windows(benchmark.where(F.col(item).isNotNull()), item, item_text)
    windows = stored(windows.groupBy("window").agg(F.collect_set("item").alias("items")))
    # At most three sizes: whole items of one or two words are shingles themselves.
    sizes = [r[0] for r in windows.select(F.least(F.size("window"), F.lit(SHINGLE))).distinct().collect()]
    prefixes = windows.select("window", "items", F.explode(_shingles("window", sizes)).alias("s"))
    prefixes = stored(prefixes.select("window", "items", F.col("s.place").alias("offset"), "s.shingle"))

    texts = documents.select(F.col(key), F.col(text).alias("held_text"))
    seen = texts.select(F.col(key).alias("id"), words(F.col("held_text")).alias("words")).select("id", F.explode(_shingles("words", sizes)).alias("s")).select("id", "s.place", "s.shingle")
    seen = stored(seen.join(prefixes.select("shingle").distinct(), "shingle", "left_semi"))
    rarity = prefixes.join(seen.groupBy("shingle").count(), "shingle")
    rarest = rarity.groupBy("window").agg(F.min_by(F.struct("shingle", "offset", "items"), F.struct("count", "offset")).alias("by")).select("window", "by.*")
    starts = seen.join(rarest, "shingle").select("id", (F.col("place") - F.col("offset")).alias("start"), "window", "items").where("start >= 0")
    starts = stored(starts.groupBy("id").agg(F.collect_list(F.struct("start", "window", "items")).alias("starts")))

    same = F.filter("starts", lambda s: F.slice("words", s["start"] + 1, F.size(s["window"])) == s["window"])
    texts = texts.join(starts, texts[key].eqNullSafe(starts["id"]), "left").select(key, "starts", words(F.col("held_text")).alias("words"))
    found = texts.select(key, F.size("words").cast("bigint").alias("n_words"), F.coalesce(same, F.array()).alias("found"))
    hit = F.array_distinct(F.flatten(F.transform("found", lambda s: F.sequence(s["start"], s["start"] + F.size(s["window"]) - 1))))
    found = found.select(key, "n_words", F.size(hit).cast("bigint").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.col("found.items")))).alias("items"))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
