"""Queries for demand trends and the market's financial and service metrics."""

from pyspark.sql import DataFrame, SparkSession

from curbline.layouts import FHV_TRIPS, HV_TRIPS, YELLOW_TRIPS
from curbline.operators import market, trends
from curbline.operators.roles import trip_days
from curbline.plans import sql_parts as sql
from curbline.sources.tables import read_layouts, read_trips


def monthly_service_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's monthly trip count, market share and year-over-year growth."""
    return trends.monthly_shares(trip_days(read_layouts(spark, data_dir)))


MONTHLY_SERVICE_SHARE_SQL = f"""
    WITH months AS (
        SELECT service, date_trunc('month', pickup)::DATE AS pickup_month, count(*) AS trip_count
        FROM ({sql.TRIP_DAYS}) WHERE pickup IS NOT NULL GROUP BY ALL)
    SELECT this.*, this.trip_count / sum(this.trip_count) OVER (PARTITION BY this.pickup_month) AS share,
        this.trip_count / earlier.trip_count - 1 AS growth
    FROM months this LEFT JOIN months earlier
        ON earlier.service = this.service AND earlier.pickup_month + INTERVAL 1 YEAR = this.pickup_month"""


def trip_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and active days by service, year and month, with subtotals and a grand total."""
    return trends.volume_rollup(trip_days(read_layouts(spark, data_dir)))


TRIP_VOLUME_ROLLUP_SQL = f"""
    SELECT (3 - grouping(service) - grouping(pickup_year) - grouping(pickup_month))::INT AS level,
        service, pickup_year, pickup_month, count(*) AS row_count, count(DISTINCT pickup) AS active_days
    FROM (SELECT *, year(pickup)::INT AS pickup_year, month(pickup)::INT AS pickup_month FROM ({sql.TRIP_DAYS}))
    GROUP BY ROLLUP (service, pickup_year, pickup_month) HAVING count(*) > 0"""


def daily_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's daily trip count, 7-day and 28-day trailing means and year-to-date total."""
    return trends.rolling_trend(trip_days(read_layouts(spark, data_dir)))


DAILY_ROLLING_TREND_SQL = f"""
    SELECT *,
        sum(trip_count) OVER (PARTITION BY service ORDER BY pickup RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS mean_7,
        sum(trip_count) OVER (PARTITION BY service ORDER BY pickup RANGE INTERVAL 27 DAYS PRECEDING) / 28 AS mean_28,
        (sum(trip_count) OVER (PARTITION BY service, year(pickup) ORDER BY pickup))::BIGINT AS year_to_date
    FROM (SELECT service, pickup, count(*) AS trip_count FROM ({sql.TRIP_DAYS}) GROUP BY ALL)
    WHERE pickup IS NOT NULL"""


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest days for each service and source year."""
    return trends.busiest_days(trip_days(read_layouts(spark, data_dir)))


BUSIEST_DAYS_SQL = f"""
    SELECT service, source_year,
        (row_number() OVER (PARTITION BY service, source_year ORDER BY count(*) DESC, pickup))::INT AS day_rank,
        pickup, dayname(pickup) AS week, count(*) AS trip_count
    FROM ({sql.TRIP_DAYS}) WHERE pickup IS NOT NULL GROUP BY service, source_year, pickup QUALIFY day_rank <= 10"""


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with far more or fewer high-volume trips than the same weekday in the surrounding weeks."""
    return trends.unusual_days(trip_days(read_trips(spark, data_dir, HV_TRIPS)))


DAILY_VOLUME_ANOMALIES_SQL = f"""
    WITH days AS (SELECT pickup, count(*) AS trip_count FROM ({sql.HV_DAYS}) GROUP BY pickup),
    compared AS (
        SELECT this.pickup, this.trip_count, median(other.trip_count) AS baseline
        FROM days this JOIN days other ON abs(this.pickup - other.pickup) IN (7, 14, 21, 28)
        GROUP BY ALL HAVING count(*) >= 4)
    SELECT *, CASE WHEN trip_count > baseline THEN 'high' ELSE 'low' END AS direction
    FROM compared WHERE trip_count > 1.5 * baseline OR trip_count < 0.5 * baseline"""


def hour_weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute high-volume trip counts and average speed by weekday and hour."""
    return trends.demand_by_hour_of_week(read_trips(spark, data_dir, HV_TRIPS))


HOUR_WEEKDAY_DEMAND_SQL = """
    WITH trips AS (
        SELECT (dayofweek(pickup_datetime) + 1)::INT AS week_number, hour(pickup_datetime)::INT AS pickup_hour,
            trip_miles > 0 AND trip_miles <= 100 AND trip_time BETWEEN 1 AND 10800 AS timed, *
        FROM hv_trips WHERE pickup_datetime IS NOT NULL),
    weekdays AS (SELECT week_number, count(DISTINCT pickup_datetime::DATE) AS dates FROM trips GROUP BY ALL)
    SELECT week_number, pickup_hour, count(*) AS trip_count, count(*) / dates AS trips_per_day,
        sum(trip_miles) FILTER (timed) / sum(trip_time) FILTER (timed) * 3600 AS miles_per_hour
    FROM trips JOIN weekdays USING (week_number) GROUP BY week_number, pickup_hour, dates"""


def operator_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly fares, tips and driver pay for each high-volume operator."""
    return market.operator_earnings(read_trips(spark, data_dir, HV_TRIPS))


OPERATOR_EARNINGS_SQL = f"""
    SELECT hvfhs_license_num, date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS trip_count,
        coalesce(sum(fare), 0) AS fare_total, coalesce(sum({sql.finite("tips")}), 0) AS tip_total,
        coalesce(sum(pay), 0) AS driver_pay_total,
        sum(pay) FILTER (fare > 0) / sum(fare) FILTER (fare > 0 AND pay IS NOT NULL) AS driver_share
    FROM (SELECT *, {sql.finite("base_passenger_fare")} AS fare, {sql.finite("driver_pay")} AS pay FROM hv_trips)
    WHERE pickup_datetime IS NOT NULL GROUP BY ALL"""


def payment_and_tip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of yellow taxi trips and the tip rate for each payment type, by year."""
    return market.payment_mix(read_trips(spark, data_dir, YELLOW_TRIPS))


PAYMENT_AND_TIP_MIX_SQL = """
    SELECT source_year, payment, count(*) AS trip_count,
        count(*) / sum(count(*)) OVER (PARTITION BY source_year) AS share,
        sum(tip_amount) FILTER (usable) / sum(fare_amount) FILTER (usable) AS tip_rate
    FROM (
        SELECT *, isfinite(tip_amount) AND isfinite(fare_amount) AND fare_amount > 0 AS usable,
            CASE payment_type WHEN 1 THEN 'card' WHEN 2 THEN 'cash' WHEN 3 THEN 'no_charge' WHEN 4 THEN 'dispute'
                WHEN 5 THEN 'unknown' WHEN 6 THEN 'voided' ELSE 'other' END AS payment
        FROM yellow_trips)
    GROUP BY source_year, payment"""


def shared_and_accessible_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's fulfilment rates for shared ride and wheelchair-accessible vehicle requests."""
    return market.fulfilment_rates(read_trips(spark, data_dir, HV_TRIPS))


SHARED_AND_ACCESSIBLE_RATES_SQL = f"""
    SELECT hvfhs_license_num, source_year, count(*) AS trip_count,
        count(*) FILTER ({sql.is_set("shared_request_flag")}) AS shared_requests,
        avg(CASE WHEN {sql.is_set("shared_match_flag")} THEN 1 ELSE 0 END)
            FILTER ({sql.is_set("shared_request_flag")}) AS shared_match_rate,
        count(*) FILTER ({sql.is_set("wav_request_flag")}) AS wav_requests,
        avg(CASE WHEN {sql.is_set("wav_match_flag")} THEN 1 ELSE 0 END)
            FILTER ({sql.is_set("wav_request_flag")}) AS wav_match_rate
    FROM hv_trips GROUP BY ALL"""


def base_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention and trip counts for cohorts of for-hire bases, grouped by first reporting year."""
    return market.base_retention(read_trips(spark, data_dir, FHV_TRIPS))


BASE_RETENTION_SQL = f"""
    WITH trips AS (SELECT {sql.BASE} AS base, source_year, sr_flag FROM fhv_trips WHERE base IS NOT NULL),
    bases AS (SELECT base, min(source_year) AS cohort_year FROM trips GROUP BY base),
    cohorts AS (SELECT cohort_year, count(*) AS members FROM bases GROUP BY cohort_year)
    SELECT cohort_year, source_year, count(DISTINCT base) AS active_bases, count(DISTINCT base) / members AS retention,
        count(*) AS trip_count, count(*) FILTER (sr_flag = 1) AS shared_count
    FROM trips JOIN bases USING (base) JOIN cohorts USING (cohort_year) GROUP BY cohort_year, source_year, members"""


def fare_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly high-volume fare and driver pay indexes against the same routes in the first source year."""
    return market.price_indexes(read_trips(spark, data_dir, HV_TRIPS))


FARE_PRICE_INDEX_SQL = """
    WITH priced AS (
        SELECT source_year, pulocationid, dolocationid, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
            base_passenger_fare AS fare, driver_pay AS pay
        FROM hv_trips
        WHERE pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
            AND isfinite(fare) AND fare > 0 AND isfinite(pay) AND pay > 0),
    first_year AS (
        SELECT pulocationid, dolocationid, avg(fare) AS old_fare, avg(pay) AS old_pay
        FROM priced WHERE source_year = (SELECT min(source_year) FROM priced) GROUP BY ALL)
    SELECT pickup_month, count(*) AS trip_count, count(old_fare) AS matched_count,
        100 * sum(fare) FILTER (old_fare IS NOT NULL) / sum(old_fare) AS fare_index,
        100 * sum(pay) FILTER (old_pay IS NOT NULL) / sum(old_pay) AS pay_index
    FROM priced LEFT JOIN first_year USING (pulocationid, dolocationid) GROUP BY ALL"""
