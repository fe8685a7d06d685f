"""SQL text shared by the jobs' reference statements (DuckDB dialect).

The statements read the tables under their own names (``ride_bookings``,
``zone_gazetteer``, ``geocode_candidates``) and restate each job's result
independently of the DataFrame code, as a test of it.
"""

from __future__ import annotations

from ridelens.functions.text import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def nt(col: str) -> str:
    """NULL for a missing-value token."""
    return f"(CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END)"


def clean_id(col: str) -> str:
    x = nt(col)
    x = f"regexp_replace({x}, '^\"+|\"+$', '', 'g')"
    x = f"regexp_replace({x}, '^''+|''+$', '', 'g')"
    return f"regexp_replace({x}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')"


def num(col: str) -> str:
    v = nt(col)
    return (f"(CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN CAST({v} AS DOUBLE) END)")


def date(col: str) -> str:
    v = nt(col)
    return (f"(CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN "
            f"TRY_CAST(split_part({v}, '-', 1) || '-' || lpad(split_part({v}, '-', 2), 2, '0') || '-' || "
            f"lpad(split_part({v}, '-', 3), 2, '0') AS DATE) END)")


def time(col: str) -> str:
    v = nt(col)
    pat = "'^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$'"
    h, m, s = (f"regexp_extract({v}, {pat}, {i})" for i in (1, 2, 3))
    return (f"(CASE WHEN regexp_matches({v}, {pat}) AND CAST({h} AS INT) <= 23 "
            f"AND CAST({m} AS INT) <= 59 AND CAST({s} AS INT) <= 59 "
            f"THEN lpad({h}, 2, '0') || ':' || lpad({m}, 2, '0') || ':' || lpad({s}, 2, '0') END)")


def cancelled(col: str = "status") -> str:
    return f"coalesce(contains(lower({col}), 'cancel'), false)"


def _clean_select(src: str, extra: str = "") -> str:
    return f"""
    SELECT row_order,{extra}
           {clean_id('booking_id')} AS booking_id,
           {clean_id('customer_id')} AS customer_id,
           {date('booking_date')} AS booking_date,
           {time('booking_time')} AS booking_time,
           {nt('status')} AS status, {nt('vehicle_type')} AS vehicle_type,
           {nt('pickup_zone')} AS pickup_zone, {nt('drop_zone')} AS drop_zone,
           {num('vtat')} AS vtat, {num('ctat')} AS ctat,
           {num('customer_cancelled')} AS customer_cancelled, {nt('customer_reason')} AS customer_reason,
           {num('driver_cancelled')} AS driver_cancelled, {nt('driver_reason')} AS driver_reason,
           {num('incomplete')} AS incomplete, {nt('incomplete_reason')} AS incomplete_reason,
           {num('fare')} AS fare, {num('distance_km')} AS distance_km,
           {num('driver_rating')} AS driver_rating, {num('customer_rating')} AS customer_rating,
           {nt('payment_method')} AS payment_method
    FROM {src}"""


_FEATURES = """
    SELECT *,
           CAST(substr(booking_time, 1, 2) AS INTEGER) AS hour_of_day,
           dayname(booking_date) AS day_of_week,
           CASE WHEN isodow(booking_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
           CAST(month(booking_date) AS INTEGER) AS month,
           CAST(weekofyear(booking_date) AS INTEGER) AS week_of_year,
           CASE WHEN CAST(substr(booking_time, 1, 2) AS INTEGER) BETWEEN 7 AND 9
                  OR CAST(substr(booking_time, 1, 2) AS INTEGER) BETWEEN 17 AND 20 THEN 1 ELSE 0 END AS peak_flag,
           CASE WHEN distance_km IS NULL THEN 'Unknown'
                WHEN distance_km < 5 THEN 'Short (<5 km)'
                WHEN distance_km < 15 THEN 'Medium (5-15 km)'
                WHEN distance_km < 30 THEN 'Long (15-30 km)'
                ELSE 'Very Long (>30 km)' END AS distance_bucket,
           CASE WHEN distance_km > 0 THEN fare / distance_km END AS fare_per_km,
           CASE WHEN customer_reason IS NOT NULL AND lower(customer_reason) <> 'null'
                 AND (customer_cancelled IS NULL OR customer_cancelled = 0) THEN 1 ELSE 0 END
             AS flag_cust_reason_no_cancel,
           CASE WHEN driver_reason IS NOT NULL AND lower(driver_reason) <> 'null'
                 AND (driver_cancelled IS NULL OR driver_cancelled = 0) THEN 1 ELSE 0 END
             AS flag_driver_reason_no_cancel
    FROM typed_first"""


def clean_bookings_cte(order: str = "row_order", extra: str = "") -> str:
    """CTEs ending in ``clean_bookings``: every line typed, then the first
    line per cleaned ID in ``order``. ``extra`` adds raw columns."""
    return f"""
typed_lines AS ({_clean_select('ride_bookings', extra)}),
typed_first AS (
    SELECT * FROM typed_lines
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY {order}) = 1),
clean_bookings AS ({_FEATURES})"""


# Clean bookings: every line typed, then the first line per cleaned ID.
CLEAN_BOOKINGS_CTE = clean_bookings_cte()

# Current cache entry per place name: the line with the largest cached_seq.
CURRENT_GAZETTEER_CTE = """
current_gazetteer AS (
    SELECT location, lat, lon, lat IS NOT NULL AND lon IS NOT NULL AS resolved
    FROM zone_gazetteer
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY cached_seq DESC) = 1)"""

_A = ("pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
      "cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)")


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = _A.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2)
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)))"


# Clean bookings with pickup and drop coordinates from the current cache.
LOCATED_BOOKINGS_CTE = CLEAN_BOOKINGS_CTE + "," + CURRENT_GAZETTEER_CTE + f""",
located_bookings AS (
    SELECT b.*, p.lat AS pickup_lat, p.lon AS pickup_lon, d.lat AS drop_lat, d.lon AS drop_lon,
           {haversine('p.lat', 'p.lon', 'd.lat', 'd.lon')} AS haversine_km
    FROM clean_bookings b
    LEFT JOIN current_gazetteer p ON b.pickup_zone = p.location
    LEFT JOIN current_gazetteer d ON b.drop_zone = d.location),
located_bookings_dev AS (
    SELECT *, CASE WHEN distance_km <> 0 THEN 100.0 * abs(haversine_km - distance_km) / distance_km END
              AS dist_deviation_pct
    FROM located_bookings)"""


def over_clean(body: str) -> str:
    """A statement over ``clean_bookings``."""
    return f"WITH {CLEAN_BOOKINGS_CTE}\n{body}"


def over_located(body: str) -> str:
    """A statement over ``located_bookings_dev`` (clean bookings with coordinates)."""
    return f"WITH {LOCATED_BOOKINGS_CTE}\n{body}"
