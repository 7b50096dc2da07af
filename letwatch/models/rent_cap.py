"""Decompose the slowdown in rents into a rent cap effect and a tourist supply effect.

The cap took effect in all areas at once, while tourist supply trends changed by different amounts
in different areas. For each area, annual trends in rent, registered case files and advertised
dwellings are fitted before and after the cap. The change in the rent trend is then regressed,
across areas, on the changes in the two supply trends. Differencing removes area fixed effects. The
slopes give the supply effect, and the intercept is the slowdown in an area whose supply trends did
not change.

Every area was subject to the cap, so its effect is confounded with other citywide shocks at that
time. Fitting the same regression on uncapped towns controls for the shocks they shared.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letwatch.session import materialize
from letwatch.settings import Dates

_DAYS_PER_YEAR = 365.25
# Supply data is not published on quarter starts, so each period is widened by this tolerance.
_DATE_TOLERANCE = timedelta(days=45)
# Keeps the normal equations solvable when a supply trend is the same in every area.
_RIDGE_PENALTY = 1e-6
_SUPPLY_REGRESSORS = ("licence", "dwelling")


def rent_cap_effect(
    area_rents: DataFrame,
    registry_by_area: DataFrame,
    dwellings: DataFrame,
    mapping: DataFrame,
    dates: Dates,
) -> DataFrame:
    """Estimate the cap effect for each mapped area with a rent trend before and after the cap.

    Trends are in percent per year and their changes in percentage points, negative for a slowdown.
    `supply_effect_pts` and `cap_effect_pts` sum to `rent_change_pts`.
    """
    trends = _compute_city_trends(
        area_rents, registry_by_area, dwellings, mapping, dates
    )
    areas = materialize(trends, "trends")
    change = F.col("rent_change_pts")
    fit = F.col("fit")
    supply_effect = _supply_effect()
    return areas.withColumn("fit", _fit_least_squares(areas).scalar()).select(
        "area_id",
        "area_label",
        "rent_before_pct",
        "rent_after_pct",
        "rent_change_pts",
        "licence_change_pts",
        "dwelling_change_pts",
        supply_effect.alias("supply_effect_pts"),
        (change - supply_effect).alias("cap_effect_pts"),
        F.when(change < 0, F.try_divide(change - supply_effect, change)).alias(
            "cap_share"
        ),
        fit["intercept"].alias("city_cap_effect_pts"),
        fit["standard_error"].alias("city_cap_effect_se"),
    )


def rent_cap_against_controls(
    area_rents: DataFrame,
    registry_by_area: DataFrame,
    dwellings: DataFrame,
    mapping: DataFrame,
    controls: DataFrame,
    dates: Dates,
) -> DataFrame:
    """Compare each mapped area's rent trend change with uncapped controls, adjusting for supply.

    Duplicate quarters in `controls` are merged by taking the maximum of each metric. If no control
    area has a rent trend both before and after the cap, the expected change and effect are null.
    """
    metrics = {"rent": "rent_per_m2", "licence": "case_files", "dwelling": "dwellings"}
    quarters = controls.groupBy("control_id", "quarter_start").agg(
        *(F.max(column).alias(column) for column in metrics.values())
    )
    control_fit = _fit_least_squares(
        _filter_comparable_areas(
            _compute_trends(quarters, "control_id", "quarter_start", dates, **metrics)
        )
    )
    expected = F.col("fit.intercept") + _supply_effect()
    areas = _compute_city_trends(
        area_rents, registry_by_area, dwellings, mapping, dates
    )
    return areas.withColumn("fit", materialize(control_fit, "fit").scalar()).select(
        "area_id",
        "area_label",
        "rent_change_pts",
        expected.alias("expected_change_pts"),
        (F.col("rent_change_pts") - expected).alias("cap_effect_pts"),
        F.col("fit.areas").alias("control_areas"),
    )


def _supply_effect() -> Column:
    return sum(
        F.col(f"fit.{name}") * F.col(f"{name}_change_pts")
        for name in _SUPPLY_REGRESSORS
    )


def _compute_city_trends(
    rents: DataFrame,
    registry: DataFrame,
    dwellings: DataFrame,
    mapping: DataFrame,
    dates: Dates,
) -> DataFrame:
    licence_trends = _compute_trends(
        registry, "area_id", "edition", dates, licence="case_files"
    )
    dwelling_trends = _compute_trends(
        dwellings, "district_id", "period", dates, dwelling="dwellings"
    )
    return _filter_comparable_areas(
        _compute_trends(rents, "area_id", "quarter_start", dates, rent="rent_per_m2")
        .join(mapping.select("area_id", "area_label", "district_id"), "area_id")
        .join(licence_trends, "area_id", "left")
        .join(dwelling_trends, "district_id", "left")
    )


def _filter_comparable_areas(trends: DataFrame) -> DataFrame:
    """Drop areas with a null rent trend change, and fill null supply trend changes with zero."""
    comparable = trends.dropna(subset="rent_change_pts")
    return comparable.fillna(0.0, [f"{name}_change_pts" for name in _SUPPLY_REGRESSORS])


def _compute_trends(
    df: DataFrame, group_key: str, date_column: str, dates: Dates, **metrics: str
) -> DataFrame:
    """Compute each metric's log-linear trend before and after the cap, and the difference."""
    day = F.col(date_column)

    def fit_trend(column: str, start: date, end: date) -> Column:
        is_valid = day.between(start - _DATE_TOLERANCE, end + _DATE_TOLERANCE) & (
            F.col(column) > 0
        )
        years = F.date_diff(day, F.lit(start)) / _DAYS_PER_YEAR
        return 100 * F.regr_slope(F.when(is_valid, F.log(column)), years)

    trends = []
    for name, column in metrics.items():
        before = fit_trend(column, dates.rent_start_quarter, dates.rent_cap_quarter)
        after = fit_trend(column, dates.rent_cap_quarter, dates.rent_quarter)
        aggregates = {
            "before_pct": before,
            "after_pct": after,
            "change_pts": after - before,
        }
        trends += [
            value.alias(f"{name}_{suffix}") for suffix, value in aggregates.items()
        ]
    return df.groupBy(group_key).agg(*trends)


def _fit_least_squares(areas: DataFrame) -> DataFrame:
    """Fit a two-regressor least squares model from covariances and return it as one struct."""
    y = "rent_change_pts"
    u = "licence_change_pts"
    v = "dwelling_change_pts"
    uu = F.var_pop(u) + _RIDGE_PENALTY
    vv = F.var_pop(v) + _RIDGE_PENALTY
    uv = F.covar_pop(u, v)
    uy = F.covar_pop(u, y)
    vy = F.covar_pop(v, y)
    count = F.count("*")
    mean_u, mean_v = F.avg(u), F.avg(v)

    determinant = uu * vv - uv * uv
    licence_slope = F.try_divide(vv * uy - uv * vy, determinant)
    dwelling_slope = F.try_divide(uu * vy - uv * uy, determinant)
    residual_variance = F.abs(F.var_pop(y) - licence_slope * uy - dwelling_slope * vy)
    # Squared Mahalanobis distance between an area with no supply change and the observed areas.
    leverage = F.try_divide(
        mean_u**2 * vv - 2 * mean_u * mean_v * uv + mean_v**2 * uu, determinant
    )
    intercept_variance = F.try_divide(residual_variance * (1 + leverage), count - 3)
    return areas.agg(
        F.struct(
            licence_slope.alias("licence"),
            dwelling_slope.alias("dwelling"),
            (F.avg(y) - licence_slope * mean_u - dwelling_slope * mean_v).alias(
                "intercept"
            ),
            F.when(count > 3, F.sqrt(intercept_variance)).alias("standard_error"),
            count.alias("areas"),
        ).alias("fit")
    )
