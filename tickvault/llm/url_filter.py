"""URL filters: host rules first, then a classifier of the words in a URL.

Host names often run words together. A unigram model, learnt from the words that
all URLs spell apart, splits each part of a host into its likeliest words (the
Viterbi path). Multinomial naive Bayes then scores the words of host and path. Its
training labels are weak: a URL counts as unwanted if one of its words is in a
given list. What occurs together with such words thereby counts as well.

Both models cover all words, however rare: they are tables, joined to the words of
each URL.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import written
from tickvault.sources.tables import read_table

#: (host, path, verdict): fits the host and its subdomains if the path starts so.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Words of unwanted sites: gambling, adult content, counterfeit goods, spam.
UNWANTED = frozenset(
    "ads adult bet bets betting bingo casino cheap cialis dating escort escorts gambling hentai jackpot loan loans lottery "
    "payday pills poker porn replica roulette sex slots spam torrent viagra warez xxx".split())
#: Ordinary words that hold an unwanted one by chance.
ORDINARY = frozenset(
    "abetting accommodating alphabet alphabets backdating betray cheapside commercialisation commercialise commercialised "
    "consolidating elucidating essex inundating intimidating invalidating liquidating mandating middlesex "
    "predating racialism replicate replicated replicates replicating replication replicator sextant sexton "
    "sloan sloane socialisation socialise socialising socialism socialist socialists specialisation specialise specialised "
    "specialising specialism specialist specialists spills pillsbury sussex torrential updating validating wessex".split())
#: What an unknown stretch of letters costs in a split, at first and per letter, in
#: costs of a word seen once. An unwanted word of four letters is thus found at
#: either end of an unknown name, one of five also within it; those of three letters
#: are in too many ordinary names (tibet, roads) and need known words around them.
UNKNOWN = (0.33, 0.33)
#: Shortest words that a run of letters may be split into.
SHORTEST = 3
#: Longest part of a host name between dots, so no word in one is longer.
LONGEST = 63
_WORDS = r"[a-z]+"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path; both empty for null and for text
    without ``://``."""
    parts = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(parts, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(parts, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule (host and path together) that fits, as struct(rule,
    verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def word_counts(urls: DataFrame) -> DataFrame:
    """(word, n): how often words stand apart in ``urls`` (host, path, n), in
    paths and in hyphenated names. Unwanted and ordinary words count once at least."""
    apart = F.regexp_extract_all("host", F.lit(r"[a-z0-9]+(?:-[a-z0-9]+)+"), F.lit(0))
    text = F.lower(F.concat_ws(" ", "path", apart))
    given = urls.sparkSession.createDataFrame([(0, w) for w in sorted(UNWANTED | ORDINARY)], "n long, word string")
    return (urls.select("n", F.explode(F.regexp_extract_all(text, F.lit(_WORDS), F.lit(0))).alias("word"))
            .where(F.length("word").between(SHORTEST, LONGEST)).union(given)
            .groupBy("word").agg(F.greatest(F.sum("n"), F.lit(1)).alias("n")))


def best_split(run: str, costs: dict[str, float], once: float) -> list[str]:
    """The cheapest split of ``run`` into known words and unknown stretches.
    ``once`` is the cost of a word seen once."""
    first, letter = (once * x for x in UNKNOWN)
    # Per place: the cheapest way there by a word, and by an unknown stretch.
    word, gap = [(0.0, 0)], [(math.inf, 0)]
    for end in range(1, len(run) + 1):
        word.append(min(((min(word[begin][0], gap[begin][0]) + costs[run[begin:end]], begin)
                         for begin in range(max(0, end - LONGEST), end) if run[begin:end] in costs), default=(math.inf, 0)))
        gap.append(min((word[end - 1][0] + first + letter, end - 1), (gap[end - 1][0] + letter, gap[end - 1][1])))
    words, end, unknown = [], len(run), gap[-1][0] < word[-1][0]
    while end:
        begin = (gap if unknown else word)[end][1]
        words.append(run[begin:end])
        # Two unknown stretches never meet.
        unknown = not unknown and gap[begin][0] < word[begin][0]
        end = begin
    return words[::-1]


def host_words(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """``hosts`` (host, distinct) with words, by the frequencies in ``counts``
    (word, n). Square roots keep names that one large site repeats from ruling
    every split. Unwanted words cost as if seen once: where they are common, they
    are no likelier to be in other names."""
    total = counts.agg(F.sum("n")).first()[0]
    once = 0.5 * math.log(total) + 1
    seen = F.when(F.col("word").isin(*UNWANTED), 1).otherwise(F.col("n"))
    costs = counts.select("word", (0.5 * F.log(total / seen) + 1).alias("cost"))
    # Every stretch of letters that may be a word.
    stretches = F.expr(f"""array_distinct(flatten(transform(
        filter(regexp_extract_all(host, '{_WORDS}', 0), r -> length(r) >= {SHORTEST}),
        r -> flatten(transform(sequence(1, length(r) - {SHORTEST - 1}), b -> transform(
            sequence({SHORTEST}, least({LONGEST}, length(r) - b + 1)), k -> substr(r, b, k)))))))""")
    known = (hosts.select("host", F.explode(stretches).alias("word")).join(costs, "word")
             .groupBy("host").agg(F.collect_list("word").alias("known"), F.collect_list("cost").alias("costs")))

    def split(batches):
        for batch in batches:
            found = []
            for host, words, prices in zip(*(c.to_pylist() for c in batch.columns)):
                own = dict(zip(words or (), prices or ()))
                found.append([w for run in re.findall(_WORDS, host) for w in best_split(run, own, once)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["host", "words"])

    return hosts.join(known, "host", "left").select("host", "known", "costs").mapInArrow(split, "host string, words array<string>")


def word_weights(split: DataFrame, unwanted: frozenset[str] = UNWANTED) -> DataFrame:
    """(word, weight): naive Bayes log odds of every word of ``split`` (host,
    path, words; distinct), counting each host's word once per path. Counts are
    smoothed with the word's overall frequency, so a word without evidence weighs
    nothing and one seen only in wanted URLs speaks for them."""
    bad = F.arrays_overlap("words", F.array(*map(F.lit, sorted(unwanted))))
    counts = written(split.select(bad.cast("long").alias("bad"), F.explode("words").alias("word"))
                     .groupBy("word").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")))
    total, bad_total = (x or 0 for x in counts.agg(F.sum("n"), F.sum("bad")).first())
    if not bad_total:
        return counts.select("word", F.lit(0.0).alias("weight"))
    share = F.col("n") / total
    in_bad = (F.col("bad") + share) / (bad_total + 1)
    in_good = (F.col("n") - F.col("bad") + share) / (total - bad_total + 1)
    return counts.select("word", F.log(in_bad / in_good).alias("weight"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and the classifier's log odds of every
    row of ``pages`` (page_id, url, ...). A rule decides where one fits, else the
    classifier: block if the odds are above 0. Null and empty URLs are allowed."""
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    distinct = written(urls.groupBy("host", "path").agg(F.count("*").alias("n")))
    hosts = host_words(distinct.select("host").distinct(), written(word_counts(distinct)))
    in_path = F.regexp_extract_all(F.lower("path"), F.lit(_WORDS), F.lit(0))
    split = written(distinct.join(hosts, "host").select("host", "path", F.concat("words", in_path).alias("words")))
    # Rounded, as the order of a sum may change its last digits.
    odds = (split.select("host", "path", F.explode("words").alias("word")).join(word_weights(split), "word")
            .groupBy("host", "path").agg(F.round(F.sum("weight"), 9).alias("log_odds")))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    return (urls.join(odds, ["host", "path"], "left").withColumn("found", found)
            .withColumn("log_odds", F.coalesce("log_odds", F.lit(0.0)))
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(F.col("log_odds") > 0, "block").otherwise("allow")).alias("verdict"),
                    "log_odds"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, tables_dir, "pages", ["page_id", "url"]))
