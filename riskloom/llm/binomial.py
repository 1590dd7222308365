"""The exact binomial CDF as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, least, lit, log, sequence, struct


def binomial_cdf(successes: Column, trials: Column, success_prob: float) -> Column:
    """Return the probability of at most `successes` in `trials`, for 0 < `success_prob` < 1.

    Each term is computed from the previous one in log space, because the first term underflows a
    double when there are many trials.
    """

    def make_state(log_term: Column, total: Column) -> Column:
        return struct(log_term.alias("log_term"), total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        log_ratio = log((trials - k) / (k + 1)) + math.log(
            success_prob / (1 - success_prob)
        )
        return make_state(acc.log_term + log_ratio, acc.total + exp(acc.log_term))

    initial_state = make_state(trials * math.log1p(-success_prob), lit(0.0))
    final_state = aggregate(sequence(lit(0), successes), initial_state, add_term)
    return least(final_state.total, lit(1.0))
