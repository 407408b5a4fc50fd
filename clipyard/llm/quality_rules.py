"""Quality rules combined by weak supervision.

Every rule looks at one statistic of a document and votes good or bad, or
abstains where the value is ordinary. How often each rule casts which vote on
good and on bad documents is estimated without labels, by
expectation-maximisation over the votes of the whole corpus. A document's
chance to be good, given all votes and their rules' accuracies, decides.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.session import checkpointed

c = F.col

SPACES = " \t\n\x0b\f\r"
# Characters that close a sentence or a quotation, in the scripts that have their own.
SENTENCE_END = "[.!?\"'”»…):;。！？」।؟]"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_closed_lines", "n_exclamations")


@dataclass(frozen=True)
class Rule:
    """Votes bad from one value of a share on and, if there is such evidence, good up to another; otherwise it abstains."""
    name: str
    share: Column
    bad_from: float
    good_to: float = -1.0

    def vote(self) -> Column:
        """1 good, -1 bad, 0 no vote; a share of nothing (NULL) gives no vote."""
        return F.when(self.share <= self.good_to, 1).when(self.share >= self.bad_from, -1).otherwise(0).cast("tinyint")


def _rules() -> list[Rule]:
    words, lines = F.nullif(c("n_words"), F.lit(0)), F.nullif(c("n_lines"), F.lit(0))
    return [Rule("symbols", c("n_symbols") / words, 0.2),
            Rule("open_lines", 1 - c("n_closed_lines") / lines, 0.5, 0.0),
            Rule("repeated_words", c("n_repeat_words") / words, 0.35),
            Rule("repeated_lines", c("n_dup_lines") / lines, 0.3),
            Rule("word_length", F.abs(c("word_chars") / words - 6), 6.0),
            Rule("exclamations", c("n_exclamations") / words, 0.3)]


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Count what the rules look at, over each whole text; a NULL text has no words.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns the
    id, the counts in ``STATISTICS``, ``base_failed`` (under 50 words, or over half of them in
    repeated three-word windows) and ``votes``, one per rule.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = texts.select("doc_id", "text", F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1)).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.translate(x, SPACES, "") != "")
    window = lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
    counted = words.select(
        "doc_id", F.size("words").alias("n_words"),
        F.char_length(F.translate("text", SPACES, "")).alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", "#*$%&|<>", ""))).alias("n_symbols"),
        (F.char_length("text") - F.char_length(F.replace("text", F.lit("!"), F.lit("")))).alias("n_exclamations"),
        lines.alias("lines"),
        F.slice(F.transform("words", window), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"))
    # Only texts in which a window occurs twice need the positions of their windows in sorted order.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = counted.withColumn("placed", F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    again = F.filter("placed", lambda x, k: (x["h"] == F.get("placed", k - 1)["h"]) | (x["h"] == F.get("placed", k + 1)["h"]))
    starts = placed.withColumn("starts", F.array_sort(F.transform(again, lambda x: x["i"])))
    # A window covers three words, fewer if the next repeated one starts before its end.
    covered = F.zip_with("starts", F.slice("starts", F.lit(2), F.size("starts")), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    sums = starts.select(
        "doc_id", *[c(x).cast("bigint") for x in ("n_words", "word_chars", "n_symbols", "n_exclamations")],
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size(F.filter("lines", lambda x: F.rlike(F.right(F.rtrim(x), F.lit(1)), F.lit(SENTENCE_END)))).cast("bigint").alias("n_closed_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("bigint").alias("n_repeat_words"))
    return sums.select("doc_id", *STATISTICS,
                       ((c("n_words") < 50) | (100 * c("n_repeat_words") > 50 * c("n_words"))).alias("base_failed"),
                       F.array(*[x.vote() for x in _rules()]).alias("votes"))


@dataclass(frozen=True)
class RuleModel:
    """Log-odds of a good document, and what each rule's vote (bad, none, good) adds to them.

    That a rule abstains helps to tell which votes go together, but is no
    evidence against a single document, so verdicts leave it out.
    """
    prior: float
    weights: list[list[float]]

    def log_odds(self, votes: list[int]) -> float:
        return self.prior + sum(w[v + 1] for w, v in zip(self.weights, votes))

    def posterior(self) -> Column:
        """Chance to be good, from the column ``votes``."""
        added = [F.when(F.get("votes", F.lit(i)) < 0, w[0]).when(F.get("votes", F.lit(i)) > 0, w[2]).otherwise(0.0) for i, w in enumerate(self.weights)]
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, added, F.lit(self.prior))))


def estimate_accuracies(statistics: DataFrame, rounds: int = 200) -> RuleModel:
    """Estimate how likely each rule votes bad, abstains or votes good on good and on bad documents, and the share of good ones.

    Documents that fail the base checks take no part. Only the number of
    documents for each combination of votes leaves the cluster, at most 3 to
    the number of rules. A bad vote never speaks for a document nor a good vote
    against it, and the share of good documents stays from 0.5 to 0.99, so that
    votes keep their meaning; an empty corpus gives the starting values.
    """
    patterns = [(r.votes, r.n) for r in statistics.where(~c("base_failed")).groupBy("votes").agg(F.count("*").alias("n")).collect()]
    # Chances of the votes bad, none and good: on bad documents, then on good ones.
    start = [0.5, 0.4, 0.1], [0.05, 0.45, 0.5]
    model = _model(0.5, [start] * len(_rules()))
    for _ in range(rounds if patterns else 0):
        good = [n / (1 + exp(-model.log_odds(votes))) for votes, n in patterns]
        bad = [n - g for (_, n), g in zip(patterns, good)]
        # Half a document in each cell keeps chances above 0.
        cast = lambda held, i: [0.5 + sum(x for x, (votes, _) in zip(held, patterns) if votes[i] == v) for v in (-1, 0, 1)]
        chances = [[[x / sum(counts) for x in counts] for counts in (cast(bad, i), cast(good, i))] for i in range(len(_rules()))]
        model = _model(sum(good) / (sum(good) + sum(bad)), chances)
    return model


def _model(share: float, chances: list) -> RuleModel:
    share = min(0.99, max(0.5, share))
    ratios = [[log(g / b) for b, g in zip(*of_rule)] for of_rule in chances]
    return RuleModel(log(share / (1 - share)), [[min(0.0, bad), none, max(0.0, good)] for bad, none, good in ratios])


def judge(docs: DataFrame) -> DataFrame:
    """Statistics, ``posterior`` quality and verdict ``kept`` of every row of ``docs`` (``doc_id``, ``text``).

    A document is kept if the base checks hold and it is more likely good than
    not. The statistics are checkpointed: the texts are read once, and filters
    on the verdict cannot repeat the work on them.
    """
    statistics = checkpointed(rule_statistics(docs))
    posterior = estimate_accuracies(statistics).posterior()
    return statistics.select("doc_id", *STATISTICS, "base_failed", (~c("base_failed") & (posterior >= 0.5)).alias("kept"),
                             posterior.alias("posterior"), "votes")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    return judge(spark.read.parquet(f"{root}/documents.parquet"))
