"""URL filtering by character language models of accepted and rejected URLs.

Two Markov models of variable order learn from URLs whose verdict is known.  Each
mixes the contexts of all lengths that it has seen, longer ones first, smoothed by
the number of different characters that followed (Witten and Bell).  A URL is judged
by the difference of its log-likelihoods per character, against a cut chosen on
known URLs that the models have not seen.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Byte values and the end of the URL.
SYMBOLS = 257


@dataclass
class UrlModel:
    """Counts of the bytes that followed each context of up to ``order`` bytes."""

    order: int
    follows: dict[bytes, Counter] = field(default_factory=lambda: defaultdict(Counter))

    def learn(self, url: bytes) -> None:
        for at in range(len(url) + 1):
            symbol = url[at] if at < len(url) else 256
            for size in range(min(self.order, at) + 1):
                self.follows[url[at - size:at]][symbol] += 1

    def sealed(self) -> UrlModel:
        """The model with each context's total, so that nothing is summed again."""
        return UrlModel(self.order, {c: (sum(n.values()), dict(n)) for c, n in self.follows.items()})

    def chance(self, context: bytes, symbol: int) -> float:
        """For sealed models: the smoothed probability of ``symbol`` after ``context``."""
        result = 1 / SYMBOLS
        for size in range(len(context) + 1):
            known = self.follows.get(context[len(context) - size:])
            if known is None:
                break
            total, counts = known
            result = (counts.get(symbol, 0) + len(counts) * result) / (total + len(counts))
        return result


@dataclass
class UrlJudge:
    accepted: UrlModel
    rejected: UrlModel
    cut: float = 0.0
    limit: int = 200_000
    known: dict[tuple[bytes, int], float] = field(default_factory=dict)

    def step(self, context: bytes, symbol: int) -> float:
        value = self.known.get((context, symbol))
        if value is None:
            if len(self.known) >= self.limit:
                self.known.clear()
            value = math.log(self.accepted.chance(context, symbol) / self.rejected.chance(context, symbol))
            self.known[context, symbol] = value
        return value

    def score(self, url: str | None) -> float:
        """Log-likelihood difference per character; above the cut is accepted."""
        text, order = (url or "").encode(), self.accepted.order
        total = sum(self.step(text[max(0, at - order):at], symbol) for at, symbol in enumerate((*text, 256)))
        return total / (len(text) + 1)


def best_cut(accepted: list[float], rejected: list[float]) -> float:
    """The cut with the least sum of both error rates, in the middle of its gap."""
    scores = sorted([(s, 1 / len(accepted)) for s in accepted] + [(s, -1 / len(rejected)) for s in rejected])
    errors, best, cut = 1.0, 1.0, scores[0][0] - 1e-9
    for (score, weight), (following, _) in zip(scores, [*scores[1:], (scores[-1][0] + 2e-9, 0)]):
        errors += weight
        if errors < best and following > score:
            best, cut = errors, (score + following) / 2
    return cut


def trained(accepted: Iterable[str], rejected: Iterable[str], order: int = 5, held_out: int = 5) -> UrlJudge:
    """Models from the URLs of both kinds; every ``held_out``-th one sets the cut instead."""
    kinds = [list(accepted), list(rejected)]
    models = []
    for urls in kinds:
        model = UrlModel(order)
        for number, url in enumerate(urls):
            if number % held_out or len(urls) < held_out:
                model.learn(url.encode())
        models.append(model.sealed())
    judge = UrlJudge(*models)
    if all(kinds):
        judge.cut = best_cut(*[[judge.score(url) for url in urls[::held_out]] for urls in kinds])
    return judge


def sampled(urls: DataFrame, most: int) -> list[str]:
    """Up to ``most`` different URLs, chosen by hash."""
    return [r["url"] for r in urls.where("url IS NOT NULL").select("url").distinct()
            .orderBy(F.xxhash64("url"), "url").limit(most).collect()]


def judged(pages: DataFrame, known: Column, sample: int = 10_000, order: int = 5) -> DataFrame:
    """``pages`` with ``url_score`` and ``accepted`` by the models, for every row.

    ``known`` is true for URLs known to be accepted, false for rejected ones and null
    otherwise.  The models learn from up to ``sample`` different URLs of each kind.
    A null URL counts as an empty one.  With one kind only, or none, scores compare
    with an untrained model.  Repeated rows are judged alike.
    """
    labelled = pages.select("url", known.alias("known"))
    judge = trained(sampled(labelled.where("known"), sample), sampled(labelled.where("NOT known"), sample), order)
    shared = pages.sparkSession.sparkContext.broadcast(judge)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(shared.value.score).astype("float64")

    kept = [c for c in pages.columns if c not in ("url_score", "accepted")]
    return (pages.select(*kept, F.pandas_udf(score, "double")("url").alias("url_score"))
            .withColumn("accepted", F.col("url_score") > judge.cut))
