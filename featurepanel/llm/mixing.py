"""Weight documents so that domains reach target shares of the tokens.

Documents need no domain of their own: a classifier built from a table of
labelled documents gives each one the probability of every domain, and rates
(how often a document is used) are fitted so that the expected tokens of each
domain match the targets.  The fit is least squares over all documents by
projected gradient steps; each step is one aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurepanel.sources.workspace import reliable_checkpoint

BINS = 16
MARKS = ("symbols", "word_length", "repeated_words", "repeated_lines")


def with_marks(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds a struct column ``_mix``: the tokens of each text (parts between
    blanks or line breaks) and marks of its form, each cut into ``BINS`` classes
    from 0.  Null counts as empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    length = F.length("_mix_text")
    words, lines = F.size("_mix_words"), F.size("_mix_lines")

    def share(part: Column) -> Column:
        # A square root spreads the small shares that tell texts apart.
        return F.least(F.floor(F.sqrt(part) * BINS), F.lit(BINS - 1)).cast("int")

    plain = F.length(F.regexp_replace("_mix_text", "[#$%&*|!]", ""))
    marks = (
        share((length - plain) / F.greatest(length, F.lit(1))),
        F.least(F.floor(length / words), F.lit(BINS - 1)).cast("int"),
        share(1 - F.size(F.array_distinct("_mix_words")) / words),
        share(1 - F.size(F.array_distinct("_mix_lines")) / lines),
    )
    tokens = F.when(length > 0, words + lines - 1).otherwise(0).alias("tokens")
    split = docs.withColumn("_mix_text", content).withColumns({"_mix_words": F.split("_mix_text", " "), "_mix_lines": F.split("_mix_text", "\n")})
    return split.withColumn("_mix", F.struct(tokens, *(m.alias(n) for m, n in zip(marks, MARKS, strict=True)))).drop("_mix_text", "_mix_words", "_mix_lines")


@dataclass(frozen=True)
class DomainTable:
    """Naive Bayes as tables: log prior of each domain, and the log share of its
    documents in each class of each mark."""

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    shares: tuple[tuple[tuple[float, ...], ...], ...]  # domain, mark, class

    def score(self, domain: int) -> Column:
        """Log of the probability of a text's marks together with a domain."""
        classes = (F.element_at(F.array(*map(F.lit, shares)), F.col(f"_mix.{mark}") + 1) for mark, shares in zip(MARKS, self.shares[domain], strict=True))
        return sum(classes, F.lit(self.priors[domain]))


def fit_domains(marked: DataFrame, domain: str = "domain") -> DomainTable:
    """Count the marks of all labelled documents by domain; rows without a
    domain are left out."""
    rows = marked.where(F.col(domain).isNotNull()).select(F.col(domain).cast("string").alias("domain"), F.array(*(f"_mix.{m}" for m in MARKS)).alias("marks"))
    counts = rows.select("domain", F.posexplode("marks").alias("mark", "at")).groupBy("domain", "mark", "at").count().collect()
    domains = tuple(sorted({row.domain for row in counts}))
    found = {(row.domain, row.mark, row.at): row["count"] for row in counts}
    totals = {d: sum(found.get((d, 0, at), 0) for at in range(BINS)) for d in domains}
    everything = sum(totals.values())

    def shares(d: str, mark: int) -> tuple[float, ...]:
        return tuple(log((found.get((d, mark, at), 0) + 0.5) / (totals[d] + 0.5 * BINS)) for at in range(BINS))

    return DomainTable(domains, tuple(log(totals[d] / everything) for d in domains), tuple(tuple(shares(d, m) for m in range(len(MARKS))) for d in domains))


@dataclass(frozen=True)
class Mix:
    """Fitted rates: the classifier and the steps that led to the rates."""

    table: DomainTable
    slopes: tuple[tuple[float, ...], ...]
    least_rate: float

    def apply(self, marked: DataFrame, doc_id: str = "doc_id") -> DataFrame:
        """Replaces ``_mix`` by a struct column ``mix``: tokens, posteriors by
        domain, rate, and copies: the rate rounded up or down by a hash of the
        id, so that it equals the rate on average."""
        scored, names = _with_posteriors(marked, self.table)
        rated = scored.withColumn("_mix_rate", _moved(F.lit(max(1.0, self.least_rate)), names, self.slopes, self.least_rate))
        whole = F.floor("_mix_rate")
        chance = F.pmod(F.xxhash64(doc_id, F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
        by_domain = F.create_map(*(x for d, n in zip(self.table.domains, names, strict=True) for x in (F.lit(d), F.col(n))))
        mix = F.struct(
            F.col("_mix.tokens").alias("tokens"),
            by_domain.cast("map<string,double>").alias("posteriors"),
            F.col("_mix_rate").alias("rate"),
            (whole + (chance < F.col("_mix_rate") - whole).cast("long")).alias("copies"),
        )
        return rated.withColumn("mix", mix).drop("_mix", "_mix_rate", *names)


def _with_posteriors(marked: DataFrame, table: DomainTable) -> tuple[DataFrame, list[str]]:
    """Adds the probability of each domain, and returns the new columns."""
    scores = {f"_mix_score{k}": table.score(k) for k in range(len(table.domains))}
    names = [f"_mix_p{k}" for k in range(len(table.domains))]
    shares = {
        name: 1 / sum((F.exp(F.least(F.col(other) - F.col(own), F.lit(50.0))) for other in scores), F.lit(0.0))
        for name, own in zip(names, scores, strict=True)
    }
    return (marked.withColumns(scores).withColumns(shares).drop(*scores) if names else marked), names


def fit_mix(marked: DataFrame, table: DomainTable, targets: Mapping[str, float], least_rate: float = 0.0, steps: int = 40, close: float = 1e-3) -> Mix:
    """Fit a rate for every document so that domains reach their target shares.

    ``targets`` gives each domain's share of the tokens.  Rates are at least
    ``least_rate``: with 1, every document stays and documents of scarce domains
    repeat; with 0, the total stays as it is.  Domains without labelled documents
    cannot be weighted and their targets are shared by the others; without any,
    all rates are 1.  ``marked`` comes from :func:`with_marks` and is read once.
    """
    weights = [targets.get(d, 0.0) for d in table.domains]
    if sum(weights) <= 0:
        return Mix(table, (), least_rate)
    # Documents with equal posteriors have equal rates, so steps run on sums.
    scored, names = _with_posteriors(marked, table)
    cells = reliable_checkpoint(scored.groupBy(*names).agg(F.sum("_mix.tokens").alias("tokens")))
    slopes = _fit_rates(cells, names, [w / sum(weights) for w in weights], least_rate, steps, close)
    return Mix(table, tuple(map(tuple, slopes)), least_rate)


def _moved(rate: Column, names: Sequence[str], slopes: Sequence[Sequence[float]], least: float) -> Column:
    """The rate after some steps: each moves it against the gradient and back
    into the allowed range."""
    for slope in slopes:
        rate = F.greatest(F.lit(least), rate - sum((F.col(n) * s for n, s in zip(names, slope, strict=True)), F.lit(0.0)))
    return rate


def _fit_rates(cells: DataFrame, names: Sequence[str], weights: Sequence[float], least: float, steps: int, close: float) -> list[list[float]]:
    """Gradients of half the squared gaps between expected and target tokens,
    each relative to the domain's present tokens.  In that scale the largest
    curvature is 1, so full steps converge.  Stops when a step changes no
    domain's gap by more than ``close``."""

    def expected(rate: Column) -> list[float]:
        row = cells.agg(*(F.sum(F.col("tokens") * rate * F.col(n)).alias(n) for n in names)).head()
        return [row[n] or 0.0 for n in names]

    present = expected(F.lit(1.0))
    if min(present) <= 0:
        return []
    total = max([least * have / w for have, w in zip(present, weights, strict=True) if w > 0] + [sum(present)])
    history: list[list[float]] = []
    before = [float("inf")] * len(names)
    # Steps are merged into the stored rate now and then to keep plans short.
    cells = cells.withColumn("rate", F.lit(max(1.0, least)))
    merged = 0
    for _ in range(steps):
        rate = _moved(F.col("rate"), names, history[merged:], least)
        gaps = [(have - w * total) / now for have, w, now in zip(expected(rate), weights, present, strict=True)]
        if max(abs(gap - last) for gap, last in zip(gaps, before, strict=True)) < close:
            break
        history.append(gaps)
        before = gaps
        if len(history) - merged == 10:
            cells, merged = reliable_checkpoint(cells.withColumn("rate", rate)), len(history) - 1
    return history
