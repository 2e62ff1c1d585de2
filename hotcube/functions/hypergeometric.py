"""The upper tail of the hypergeometric distribution as a native column expression."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def hypergeometric_upper_tail(marked: Column, drawn: Column, n_marked: int, n_all: int) -> Column:
    """The probability of at least ``marked`` marked items among ``drawn`` ones.

    ``drawn`` different items are taken out of ``n_all``, of which ``n_marked`` are marked, every
    choice being equally likely.  The terms are added up from the outermost inwards, each from log-factorials.
    """
    log_factorials = F.lit(np.array([math.lgamma(k + 1.0) for k in range(n_all + 1)]))

    def log_choose(n: Column, k: Column) -> Column:
        def at(i: Column) -> Column:
            return F.get(log_factorials, i.cast("int"))

        return at(n) - at(k) - at(n - k)

    rest = F.lit(n_all - n_marked)
    least = F.greatest(marked.cast("int"), drawn.cast("int") - rest, F.lit(0))
    most = F.least(drawn.cast("int"), F.lit(n_marked))
    total = log_choose(F.lit(n_all), drawn)
    terms = F.when(least <= most, F.sequence(most, least)).otherwise(F.array().cast("array<int>"))
    tail = F.aggregate(
        terms, F.lit(0.0),
        lambda acc, k: acc + F.exp(log_choose(F.lit(n_marked), k) + log_choose(rest, drawn - k) - total),
    )
    return F.least(tail, F.lit(1.0))
