"""Quality rules for documents: word statistics and line frequency across documents.

Everything here is made of built-in functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.mixing import SPACE, split_words
from airlake.llm.storage import stored

#: Bits of a packed window that hold its position: no array of strings has more elements.
PLACE_BITS = 27
SYMBOLS = "[#*$%&|<>]+"


def repeated_words(words: Column, n: int = 3) -> Column:
    """How many words lie in an n-word window that occurs at least twice in the array.

    Windows are packed into longs, a hash above their position, so that sorting
    brings equal windows together; neighbours count only if their words agree.
    """
    mask = (1 << PLACE_BITS) - 1

    def packed(words: Column) -> Column:
        last = F.size(words) - n
        places = F.when(last > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        window = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)])
        return F.sort_array(F.transform(places, lambda i: window(i).bitwiseAND(F.lit(~mask)).bitwiseOR(i.cast("long"))))

    def repeats(words: Column, ordered: Column) -> Column:
        place = lambda x: x.bitwiseAND(F.lit(mask)).cast("int")
        window = lambda x: F.slice(words, place(x) + 1, n)
        same = lambda x, y: F.coalesce((F.shiftright(x, PLACE_BITS) == F.shiftright(y, PLACE_BITS)) & (window(x) == window(y)), F.lit(False))
        found = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)))
        return F.sort_array(F.transform(found, place))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("sum"), F.lit(-n).alias("last")),
            lambda a, x: F.struct((a["sum"] + F.least(x - a["last"], F.lit(n))).alias("sum"), x.alias("last")),
            lambda a: a["sum"].cast("long"),
        )

    return once(words, lambda w: once(packed(w), lambda ordered: covered(repeats(w, ordered))))


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """then(value), with value worked out a single time, however often `then` and its lambdas name it.

    A plain column won't do: the optimiser may copy its expression to each place
    where it is named, and so into loops.
    """
    return F.get(F.transform(F.array(value), then), F.lit(0))


def word_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text (null: none).

    Lines end at newlines; one is a duplicate if it has a word and equals an
    earlier line.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    symbols = F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))
    docs = docs.withColumns({"_words": split_words(F.col(text)), "_lines": lines, "n_symbols": symbols.cast("long")})
    return docs.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")),
        }
    ).drop("_words", "_lines")


def basic_failure() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def line_key(line: Column) -> Column:
    """A hash of a line in lower case, trimmed, with any number as 0; null for a line without words."""
    plain = F.regexp_replace(F.lower(F.btrim(line, F.lit(SPACE))), "[0-9]+", "0")
    return F.when(plain != "", F.xxhash64(plain))


def frequent_lines(docs: DataFrame, least_docs: int = 20, share: float = 0.002, text: str = "text", host: str = "source") -> DataFrame:
    """One row per host with the keys of its boilerplate: host, frequent.

    A line counts as boilerplate where the documents of the host that hold it
    number at least least_docs and more than `share` of the host's documents.
    Documents with the same text count once, so that copies of a document don't
    make its lines boilerplate.  A null host is a host of its own.
    """
    keys = F.filter(F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), line_key), lambda x: x.isNotNull())
    docs = docs.select(F.col(host).alias("host"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("copy"), F.array_distinct(keys).alias("lines"))
    # Combined before the shuffle: a host, a line or a text may hold a third of all rows.
    docs = stored(docs.groupBy("host", "copy").agg(F.first("lines").alias("lines")), "lines")
    held = docs.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    sizes = docs.groupBy("host").agg(F.count("*").alias("size"))
    held, sizes = held.where(F.col("n") >= least_docs).alias("a"), sizes.alias("b")
    above = held.join(sizes, F.col("a.host").eqNullSafe(F.col("b.host"))).where(F.col("n") > F.col("size") * share)
    return stored(above.groupBy("a.host").agg(F.collect_list("line").alias("frequent")), "frequent_lines")


def drop_frequent_lines(docs: DataFrame, frequent: DataFrame, least_left: float = 0.3, text: str = "text", host: str = "source") -> DataFrame:
    """docs without the boilerplate lines of their host, and with `depleted`: too little of the text is left.

    Lines end at newlines.  A document is depleted if less than least_left of
    its characters remain; texts that lose nothing, null ones too, never are.
    """
    hosts = frequent.select(F.col("host").alias("_host"), F.col("frequent").alias("_frequent"))
    # A host has at most its mean number of lines divided by `share`; broadcast while that is small in total.
    if (frequent.agg(F.sum(F.size("frequent"))).first()[0] or 0) <= 2_000_000:
        hosts = F.broadcast(hosts)
    docs = docs.join(hosts, F.col(host).eqNullSafe(F.col("_host")), "left")
    lines = F.filter(F.split(F.col(text), "\n"), lambda x: ~F.coalesce(F.array_contains("_frequent", line_key(x)), F.lit(False)))
    docs = docs.withColumn("_left", F.when(F.col("_frequent").isNull(), F.col(text)).otherwise(F.array_join(lines, "\n")))
    depleted = F.coalesce((F.length("_left") < F.length(text)) & (F.length("_left") < least_left * F.length(text)), F.lit(False))
    return docs.withColumns({"depleted": depleted, text: F.col("_left")}).drop("_host", "_frequent", "_left")
