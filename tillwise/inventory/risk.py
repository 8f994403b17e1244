"""Stock-out probability over the replenishment lead time.

Lead-time demand is modelled as a sum of independent normal daily demands, each clipped at 0. A
stock-out occurs when demand strictly exceeds stock. The cumulants are known exactly, so every
metric is a column expression over per-product statistics. No random sampling is used, so results
are deterministic.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import normal
from tillwise.inventory.demand import LEAD_DAYS, reorder_point
from tillwise.operators.ranking import top_k
from tillwise.operators.trend import Z_95

# Lower bound on the demand mean and standard deviation in `stockout_risk_interval`.
_MIN_DEMAND = 0.01


def stockout_risk(stats: DataFrame, lead_days: int = LEAD_DAYS) -> DataFrame:
    """Return `demand_stats` with the reorder point and `p_stockout` rounded to four decimals."""
    mean, stddev, stock = map(
        F.col, ("mean_daily_demand", "std_daily_demand", "stock_units")
    )
    zero_variance_prob = (lead_days * mean > stock).cast("double")
    probability = (
        F.when(stddev == 0, zero_variance_prob)
        .otherwise(_rounded_stockout_probability())
        .alias("p_stockout")
    )
    return _with_derived_columns(
        reorder_point(stats, lead_days), _stockout_probability_exprs(lead_days)
    ).select(
        "product_id", mean, stddev, stock, probability, "recommended_reorder_point"
    )


def top_stockout_risks(risk_scores: DataFrame, k: int = 5) -> DataFrame:
    return top_k(
        risk_scores, k, [F.desc("p_stockout"), "product_id"], "risk_rank"
    ).select(
        "risk_rank",
        "product_id",
        "p_stockout",
        "stock_units",
        "recommended_reorder_point",
    )


def stockout_risk_interval(
    stats: DataFrame,
    lead_days: int = LEAD_DAYS,
    trials: int = 10_000,
    service_level: float = 0.95,
) -> DataFrame:
    """Return the stock-out probability and the stock required to meet `service_level`.

    Includes the probability's 95% confidence interval for a sample of `trials` lead times.
    """
    clipped_cols = {
        name: F.greatest(name, F.lit(_MIN_DEMAND))
        for name in ("mean_daily_demand", "std_daily_demand")
    }
    exprs = _stockout_probability_exprs(lead_days) | _required_stock_exprs(
        lead_days, service_level
    )
    probability = _rounded_stockout_probability()
    margin_of_error = Z_95 * F.sqrt(probability * (1 - probability) / trials)
    return _with_derived_columns(stats.withColumns(clipped_cols), exprs).select(
        "product_id",
        F.round("mean_daily_demand", 2).alias("daily_mean_demand"),
        F.col("stock_units").alias("current_stock"),
        probability.alias("p_stockout"),
        F.round(_clamp_probability(probability - margin_of_error), 4).alias(
            "ci_95_low"
        ),
        F.round(_clamp_probability(probability + margin_of_error), 4).alias(
            "ci_95_high"
        ),
        F.round("cover", 1).alias("recommended_reorder_point"),
    )


def _rounded_stockout_probability() -> Column:
    probability = F.round(_clamp_probability(F.col("chance")), 4)
    return F.when(F.col("stock_units") < 0, 1.0).otherwise(probability)


def _clamp_probability(value: Column) -> Column:
    return F.when(value < 0, 0.0).when(value > 1, 1.0).otherwise(value)


def _with_derived_columns(stats: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """Add `exprs` as columns; each may reference earlier ones and the daily raw moments `m0`-`m5`.

    In units of its standard deviation, daily demand is max(Z + r, 0). Each higher moment is derived
    from the previous two, and `m0` is the probability of nonzero demand.
    """
    moment_exprs = {
        "steadiness": "try_divide(mean_daily_demand, std_daily_demand)",
        # Above 8, clipping is negligible and larger raw moments cause catastrophic cancellation.
        "r": "if(steadiness > 8, 8, steadiness)",
        "m0": normal.survival_function("-r"),
        "m1": f"r * m0 + {normal.pdf('r')}",
        **{f"m{n}": f"r * m{n - 1} + {n - 1} * m{n - 2}" for n in range(2, 6)},
    }
    return stats.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in (moment_exprs | exprs).items())
    )


def _cumulant_exprs(k: str, m: str) -> dict[str, str]:
    """Build SQL for the first five cumulants (column prefix `k`) from raw moments (prefix `m`)."""
    return {
        f"{k}1": f"{m}1 + (steadiness - r)",
        f"{k}2": f"{m}2 - {m}1 * {m}1",
        f"{k}3": f"{m}3 - {m}1 * {m}2 - 2 * {k}2 * {m}1",
        f"{k}4": f"{m}4 - {m}1 * {m}3 - 3 * {k}2 * {m}2 - 3 * {k}3 * {m}1",
        f"{k}5": f"{m}5 - {m}1 * {m}4 - 4 * {k}2 * {m}3 - 6 * {k}3 * {m}2 - 4 * {k}4 * {m}1",
    }


def _stockout_probability_exprs(days: int) -> dict[str, str]:
    """Build SQL expressions for the stock-out probability (`chance`).

    Sums over the binomially distributed number `n` of days with nonzero demand. The n = 1 term is
    exact. For larger `n`, total demand is smooth enough for an Edgeworth expansion: the normal tail
    at the standardised stock `z`, corrected by the standardised cumulants `g` of a nonzero day.
    """
    h = {degree: normal.hermite(degree, "z") for degree in (2, 3, 4, 5, 6, 8)}
    correction = (
        f"g3 * {h[2]} / 6 / sqrt(n) + (g4 * {h[3]} / 24 + g3 * g3 * {h[5]} / 72) / n"
        f" + (g5 * {h[4]} / 120 + g3 * g4 * {h[6]} / 144 + pow(g3, 3) * {h[8]} / 1296)"
        " / pow(n, 1.5)"
    )
    series = f"{normal.survival_function('z')} + {normal.pdf('z')} * ({correction})"
    log_binomials = ", ".join(
        f"{math.log(math.comb(days, n))}D" for n in range(days + 1)
    )
    pmf = f"exp(array({log_binomials})[n] + n * ln(m0) + ({days} - n) * ln(greatest(1 - m0, 1e-300)))"
    day_counts = f"sequence(1, {days})"
    return {
        **{f"t{n}": f"m{n} / m0" for n in range(1, 6)},
        **_cumulant_exprs("c", "t"),
        **{f"g{n}": f"c{n} / pow(c2, {n} / 2)" for n in range(3, 6)},
        "stock": "try_divide(stock_units, std_daily_demand)",
        "one_day": f"{normal.survival_function('stock - steadiness')} / m0",
        "scores": f"transform({day_counts}, n -> (stock - n * c1) / sqrt(n * c2))",
        "terms": f"zip_with({day_counts}, scores, (n, z) -> {pmf} * if(n = 1, one_day, {series}))",
        "chance": "aggregate(terms, 0D, (total, term) -> total + term)",
    }


def _required_stock_exprs(days: int, service_level: float) -> dict[str, str]:
    """Build SQL for the stock (`cover`) that meets `service_level`, by Cornish-Fisher expansion."""
    z = NormalDist().inv_cdf(service_level)
    quantile = (
        f"{z} + skew * {(z**2 - 1) / 6} + excess * {(z**3 - 3 * z) / 24}"
        f" + skew * skew * {(5 * z - 2 * z**3) / 36}"
    )
    return {
        **_cumulant_exprs("k", "m"),
        "skew": f"k3 / pow(k2, 1.5) / sqrt({days})",
        "excess": f"k4 / pow(k2, 2) / {days}",
        "cover": f"std_daily_demand * ({days} * k1 + sqrt({days} * k2) * ({quantile}))",
    }
