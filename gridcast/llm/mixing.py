"""Mix documents to target shares of domains that are only known for a labelled few.

A classifier learned from a labelled table gives every document a posterior
over the domains. A document then counts towards all domains by its
posterior, and projected-gradient least squares finds nonnegative sampling
rates under which the expected tokens of each domain meet their target.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.staging import stage

#: A word, or a run of symbols.
TOKEN = r"\p{L}+|[^\p{L}\s]{2,}"
#: Most labelled documents per domain to learn from, and marker tokens to keep per domain.
SAMPLE_PER_DOMAIN, MARKERS_PER_DOMAIN = 5000, 60
#: Fewest sampled documents of its own domain that must hold a marker, and how many times more often its domain must hold it.
MARKER_TEXTS, MARKER_LIFT = 8, 4.0
#: Steps of the fit at most, and the share of all tokens that a target may be missed by; less progress than that ends the fit too.
STEPS, CLOSE = 40, 0.002


@dataclass
class DomainModel:
    """Naive Bayes over the marker tokens that a text holds and those that it lacks.

    Per domain: the log of its share, of the chance that a text holds no
    marker, and what each marker found adds. So one stray marker does not
    outweigh the lack of all the others that its domain's texts hold.
    """

    domains: list[str]
    base: list[float]
    blank: list[float]
    markers: dict[str, list[float]] = field(default_factory=dict)

    def with_shares_of(self, labels: DataFrame, domain_col: str = "domain") -> DomainModel:
        """The same model for documents whose domains have the shares found in ``labels``."""
        found = {r[0]: r[1] for r in labels.groupBy(domain_col).count().collect()}
        sizes = [found.get(d, 0) + 0.5 for d in self.domains]
        return replace(self, base=[math.log(n / sum(sizes)) for n in sizes])

    def add_posterior(self, rows: DataFrame, tokens: str) -> DataFrame:
        """``rows`` with ``posterior``, an array of one probability per domain for the tokens in a column."""
        names = F.array(*[F.lit(m) for m in self.markers]).cast("array<string>")
        scores = []
        for d, base in enumerate(map(sum, zip(self.base, self.blank))):
            parts = F.create_map(*[F.lit(x) for m, w in self.markers.items() for x in (m, w[d])])
            scores.append(F.aggregate("_found", F.lit(base), _plus_part(parts)) if self.markers else F.lit(base))
        odds = F.transform("_scores", lambda s: F.exp(s - F.col("_top")))
        return (
            rows.withColumn("_found", F.array_intersect(tokens, names))
            .withColumn("_scores", F.array(*scores))
            .withColumn("_top", F.array_max("_scores"))
            .withColumn("_odds", odds)
            .withColumn("_sum", F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b))
            .withColumn("posterior", F.transform("_odds", lambda x: x / F.col("_sum")))
            .drop("_found", "_scores", "_top", "_odds", "_sum")
        )


def _plus_part(parts: Column):
    return lambda total, marker: total + F.element_at(parts, marker)


def tokens_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(TOKEN), F.lit(0))


def fit_domains(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                domain_col: str = "domain", per_domain: int = SAMPLE_PER_DOMAIN) -> DomainModel:
    """Learn the domains from a labelled table of (id, domain).

    At most about ``per_domain`` documents of each domain are read; their ids
    are broadcast, so no text is shuffled. A marker
    is a token that texts of one domain hold several times as often as others;
    only the markers and their counts reach Spark's driver. Labels without
    an id or a domain, or for unknown documents, teach nothing.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(domain_col).cast("string").alias("_domain")).dropna()
    sizes = {r["_domain"]: r["count"] for r in known.groupBy("_domain").count().collect()}
    domains = sorted(sizes)
    if not domains:
        raise ValueError("the labelled table names no domain")
    sample = known.sampleBy("_domain", {d: min(1.0, per_domain / n) for d, n in sizes.items()}, seed=5)
    texts = stage(
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(sample), "_id")
        .select("_domain", F.array_distinct(tokens_of(F.col("_text"))).alias("tokens")), "domain-sample")
    sampled = {r["_domain"]: r["count"] for r in texts.groupBy("_domain").count().collect()}
    total = sum(sizes.values())
    counts = [F.count(F.when(F.col("_domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(domains)]
    shares = [((F.col(f"n{i}") + 0.5) / (sampled.get(d, 0) + 1.0)).alias(f"p{i}") for i, d in enumerate(domains)]
    by_token = (
        texts.select("_domain", F.explode("tokens").alias("token")).groupBy("token").agg(*counts)
        .where(F.greatest(F.lit(0), *[F.col(f"n{i}") for i in range(len(domains))]) >= MARKER_TEXTS)
        .select("token", *[f"n{i}" for i in range(len(domains))], *shares))
    by_token = stage(by_token, "domain-tokens")
    markers: dict[str, list[float]] = {}
    for i in range(len(domains)):
        others = [F.col(f"p{j}") for j in range(len(domains)) if j != i]
        if not others:
            break
        most = F.greatest(*others) if len(others) > 1 else others[0]
        gain = F.col(f"p{i}") * F.log(F.col(f"p{i}") / most)
        own = (F.col(f"n{i}") >= MARKER_TEXTS) & (F.col(f"p{i}") > MARKER_LIFT * most)
        for r in by_token.where(own).orderBy(gain.desc(), "token").limit(MARKERS_PER_DOMAIN).collect():
            markers[r["token"]] = [r[f"p{j}"] for j in range(len(domains))]
    return DomainModel(
        domains, [math.log(sizes[d] / total) for d in domains],
        [sum(math.log(1 - p[i]) for p in markers.values()) for i in range(len(domains))],
        {m: [math.log(p / (1 - p)) for p in shares_] for m, shares_ in markers.items()})


def rate_after(posterior: Column, steps: list[list[float]]) -> Column:
    """A document's rate after gradient ``steps``: it starts at 1 and never falls below 0."""
    if not steps:
        return F.lit(1.0)
    moves = F.expr(f"array({', '.join('array(' + ', '.join(f'{x:.17e}D' for x in s) + ')' for s in steps)})")
    return F.aggregate(moves, F.lit(1.0), lambda rate, move: F.greatest(F.lit(0.0), rate - F.aggregate(
        F.zip_with(posterior, move, lambda p, m: p * m), F.lit(0.0), lambda a, b: a + b)))


def fit_rates(members: DataFrame, targets: list[float], size: float = 1.0) -> list[list[float]]:
    """Gradient steps towards rates whose expected tokens by domain are ``targets`` of ``size`` times the whole.

    ``members`` has ``tokens`` (a count) and ``posterior``. The loss is the
    squared miss of each domain relative to its present size. All documents
    share the same few numbers per step, so no rates are stored or moved:
    each step is one sum per domain over all documents.
    """
    def sums(steps: list[list[float]]) -> list[float]:
        weight = F.col("tokens") * rate_after(F.col("posterior"), steps)
        row = members.agg(*[F.sum(weight * F.col("posterior")[i]) for i in range(len(targets))]).first()
        return [float(x or 0.0) for x in row]

    present = sums([])
    whole = sum(present)
    steps: list[list[float]] = []
    if not whole:
        return steps
    before = math.inf
    for _ in range(STEPS):
        misses = [s - t * size * whole for s, t in zip(sums(steps), targets)]
        worst = max(abs(m) for m in misses) / whole
        if worst < CLOSE or worst > (1 - CLOSE) * before:
            break
        before = worst
        steps.append([m / max(p, 1e-9 * whole) for m, p in zip(misses, present)])
    return steps


@dataclass
class Mixture:
    """A fitted mixture: expressions over the text column of any row."""

    model: DomainModel
    steps: list[list[float]]

    def apply(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``docs`` with ``posterior``, ``rate`` and ``copies`` (how often to read the row, which may be 0).

        Write the result before filtering by ``copies``: the planner would
        otherwise repeat these expressions in the filter.
        """
        rated = self.model.add_posterior(docs.withColumn("_tokens", tokens_of(F.col(text_col))), "_tokens")
        rated = rated.drop("_tokens").withColumn("rate", rate_after(F.col("posterior"), self.steps))
        return rated.withColumn("copies", copies(F.col("rate"), F.col(id_col)))


def copies(rate: Column, key: Column) -> Column:
    """``rate`` rounded up or down by a fixed draw from ``key``, so that the mean stays the rate."""
    draw = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    return F.floor(rate + draw).cast("int")


def memberships(docs: DataFrame, model: DomainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, ``tokens``, ``posterior``) per row of ``docs``."""
    found = docs.select(F.col(id_col).alias("id"), tokens_of(F.col(text_col)).alias("found"))
    return model.add_posterior(found, "found").select(
        "id", F.size("found").cast("long").alias("tokens"), "posterior")


def mix_to_targets(docs: DataFrame, labels: DataFrame, targets: dict[str, float], id_col: str = "doc_id",
                   text_col: str = "text", domain_col: str = "domain", size: float = 1.0) -> tuple[DataFrame, Mixture]:
    """Rates for every document so that domains reach their target shares of all tokens.

    ``size`` is the number of tokens wanted, as a multiple of those present.
    ``targets`` maps domains to shares; they are scaled to sum to 1, and
    domains without one get 0. Returns a row (id, ``tokens``, ``posterior``,
    ``rate``, ``copies``) per row of ``docs``, and the mixture for use on
    rows with texts. The posterior lists the domains in alphabetic order. A
    null text has no tokens and gets its rate from the labels' shares alone.
    Repeated rows get equal rates. Other columns are not read.
    """
    return mix_by_model(docs, fit_domains(docs, labels, id_col, text_col, domain_col), targets, id_col, text_col, size)


def mix_by_model(docs: DataFrame, model: DomainModel, targets: dict[str, float], id_col: str = "doc_id",
                 text_col: str = "text", size: float = 1.0) -> tuple[DataFrame, Mixture]:
    """``mix_to_targets`` with a fitted model, for documents of which a domain may be all but gone."""
    wanted = [max(0.0, targets.get(d, 0.0)) for d in model.domains]
    if not sum(wanted):
        raise ValueError(f"no target for any of the domains {model.domains}")
    members = stage(memberships(docs, model, id_col, text_col), "memberships")
    steps = fit_rates(members, [w / sum(wanted) for w in wanted], size)
    rate = rate_after(F.col("posterior"), steps)
    rows = members.withColumn("rate", rate).select(
        F.col("id").alias(id_col), "tokens", "posterior", "rate", copies(F.col("rate"), F.col("id")).alias("copies"))
    return rows, Mixture(model, steps)
