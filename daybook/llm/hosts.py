"""Quality rules judged by host: sites whose documents mostly fail are left out as a whole.

Plain rules are checked for each document. How often each rule fails is then
counted by host. A host with few documents says little about itself, so its
rate is drawn towards that of all hosts: a beta distribution is fitted to the
rates of all hosts and serves as the prior, and a host's verdict is read from
its posterior mean. The verdicts are joined back to the documents.

Everything runs as Spark SQL functions. The measures of a text are computed
within its row, and only those few numbers are stored, aggregated and joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.stored import stored

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
#: A run of this many words (a power of two) that stands in a text twice counts as repeated.
RUN = 8

#: Rules by name: whether a document with the given measures fails.
RULES: dict[str, Column | Callable[[], Column]] = {
    "too_short": lambda: F.col("n_words") < 20,
    "repetitive": lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
    "symbols": lambda: F.col("n_symbols") > F.col("n_words"),
    "odd_words": lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
}
#: Rules that rule out a document by itself.
BASE_RULES = ("too_short", "repetitive")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words stand in runs of RUN words that the array holds twice or more, the first included.

    Runs are compared by a 64-bit hash. Only texts with a repeated run are sorted.
    """
    def covered(places: Column) -> Column:
        """Words covered by runs starting at the given places, in order."""
        start = F.struct(F.lit(-RUN).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            places, start,
            lambda so_far, at: F.struct(at.alias("last"), (so_far["n"] + F.least(F.lit(RUN), at - so_far["last"])).alias("n")),
            lambda so_far: so_far["n"])

    def again(runs: Column) -> Column:
        by_hash = F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        same = let(by_hash, lambda rows: F.filter(rows, lambda row, k: (
            row["run"].eqNullSafe(F.get(rows, k - 1)["run"]) | row["run"].eqNullSafe(F.get(rows, k + 1)["run"]))))
        return covered(F.array_sort(F.transform(same, lambda row: row["at"])))

    def joined(runs: Column, step: int) -> Column:
        """From a hash of the words at each place, one of twice as many."""
        return let(runs, lambda r: F.zip_with(
            r, F.slice(r, F.lit(step + 1), F.size(r) - step), lambda here, ahead: F.xxhash64(here, ahead)))

    def count(w: Column) -> Column:
        runs, step = F.transform(w, lambda word: F.xxhash64(word)), 1
        while step < RUN:
            runs, step = joined(runs, step), 2 * step
        runs = let(runs, lambda r: F.slice(r, F.lit(1), F.size(r) - RUN + 1))  # the last ones reach beyond the end
        return F.when(F.size(w) > RUN, let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), again(r))))

    return F.coalesce(let(words, count), F.lit(0).cast("long"))


def measures(text: Column) -> dict[str, Column]:
    """Plain measures of a text, all bigint; a null text has no words.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in repeated runs.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    found = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(words),
    }
    return {name: value.cast("long") for name, value in found.items()}


def failure_rates(judged: DataFrame, rules: list[str], host_col: str = "host") -> DataFrame:
    """Per host, the failure rate of each rule (boolean columns), drawn towards the rate of all hosts.

    The prior is the beta distribution whose mean is the rate over all
    documents and whose variance is what the hosts' rates show beyond chance
    (by the method of moments). If they show none, all hosts share one rate.
    """
    hosts = judged.groupBy(host_col).agg(F.count("*").alias("n"), *[F.sum(F.col(r).cast("long")).alias(r) for r in rules])
    hosts = stored(hosts, "hosts")
    n = F.col("n")
    whole = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum(n * n).alias("squares"),
                      *[F.sum(r).alias(r) for r in rules]).first()
    if not whole["hosts"]:
        return hosts.select(host_col, *[F.lit(0.0).alias(r) for r in rules])
    means = {r: whole[r] / whole["n"] for r in rules}
    spread = hosts.agg(*[F.sum(n * (F.col(r) / n - m) ** 2).alias(r) for r, m in means.items()]).first()
    shrunk = []
    for r, m in means.items():
        chance = m * (1 - m)
        # expected spread: chance * (hosts - 1) + variance * (n - squares / n)
        room = whole["n"] - whole["squares"] / whole["n"]
        variance = (spread[r] - chance * (whole["hosts"] - 1)) / room if room > 0 else 0.0
        if chance <= 0 or variance <= 0:
            shrunk.append(F.lit(float(m)).alias(r))
            continue
        weight = max(chance / variance - 1, 0.0)  # alpha + beta: how many documents the prior is worth
        shrunk.append(((F.col(r) + m * weight) / (n + weight)).alias(r))
    return hosts.select(host_col, *shrunk)


def judge_by_host(docs: DataFrame, host_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                  most_failures: float = 0.5) -> DataFrame:
    """Measures of every document, its own verdict and that of its host.

    Columns: the id, the measures, ``base_failed`` (a rule of BASE_RULES fails),
    ``host_failed`` (of some rule, more than ``most_failures`` of the host's
    documents are expected to fail) and ``kept`` (neither). One row per input
    row. Documents without a host (null) are judged by themselves only.
    """
    rules = {name: rule() for name, rule in RULES.items()}
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{host_col}`").alias("host"), F.col(f"`{text_col}`").alias("text"))
    measured = stored(texts.select("id", "host", *[c.alias(name) for name, c in measures(F.col("text")).items()]), "measures")
    rates = failure_rates(measured.where(F.col("host").isNotNull()).select("host", *[c.alias(r) for r, c in rules.items()]), list(rules))
    # stored, so that the planner knows its size: hosts that fail are sent to every executor only if they are few
    bad = stored(rates.where(F.greatest(*rules) > most_failures).select("host", F.lit(True).alias("host_failed")), "bad-hosts")
    base = F.lit(False)
    for r in BASE_RULES:
        base = base | rules[r]
    joined = measured.join(bad, "host", "left").withColumns({
        "base_failed": base, "host_failed": F.coalesce("host_failed", F.lit(False))})
    return joined.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "host_failed", (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"))


def host_rules_of_documents(spark, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a source that mostly does."""
    return judge_by_host(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text"))
