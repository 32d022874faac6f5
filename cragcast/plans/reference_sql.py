"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant computes one job's result directly from the input tables,
registered as views under their table names.  The SQL is written from the
job descriptions, independently of the Spark code, and the tests compare
the two.  Shared steps are common table expressions composed below.
"""

from __future__ import annotations

# ---------------------------------------------------------------- catalogue

_EXTRACTED = """
extracted AS (
    SELECT id AS crag_id, name AS crag_name, slug, county, country, rocktype, direction, is_hill,
           latitude, longitude, routes_count, routes.sectors AS sectors, scraped_at
    FROM crags
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) = 1
)"""

_FLAT = _EXTRACTED + """,
sector_rows AS (
    SELECT e.* EXCLUDE (sectors),
           CASE WHEN coalesce(len(e.sectors), 0) > 0 THEN CAST(g.i - 1 AS INTEGER) END AS sector_pos,
           CASE WHEN coalesce(len(e.sectors), 0) > 0 THEN e.sectors[g.i] END AS sector
    FROM extracted e, unnest(range(1, greatest(coalesce(len(e.sectors), 0), 1) + 1)) AS g(i)
),
flat AS (
    SELECT s.* EXCLUDE (sector), s.sector.sector_name AS sector_name,
           CASE WHEN coalesce(len(s.sector.routes), 0) > 0 THEN CAST(r.j - 1 AS INTEGER) END AS route_pos,
           CASE WHEN coalesce(len(s.sector.routes), 0) > 0 THEN s.sector.routes[r.j] END AS route
    FROM sector_rows s, unnest(range(1, greatest(coalesce(len(s.sector.routes), 0), 1) + 1)) AS r(j)
),
flattened AS (
    SELECT crag_id, crag_name, slug, county, country, rocktype, direction, is_hill, latitude, longitude,
           routes_count, scraped_at, sector_pos, sector_name, route_pos, route.name AS route_name,
           route.grade AS grade, route.type AS type, route.difficulty AS difficulty, route.stars AS stars
    FROM flat
)"""


def _nul(col: str) -> str:
    return f"CASE WHEN {col} IN ('Summit', 'summit') THEN NULL ELSE {col} END"


_CLEANED = _FLAT + f""",
desentineled AS (
    SELECT crag_id, sector_pos, route_pos,
           {_nul('sector_name')} AS sector_name, {_nul('crag_name')} AS crag_name,
           {_nul('county')} AS county, {_nul('country')} AS country, {_nul('rocktype')} AS rocktype,
           CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
           CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
           routes_count, {_nul('route_name')} AS route_name, {_nul('type')} AS type, {_nul('grade')} AS g
    FROM flattened
    WHERE NOT (coalesce(latitude = 0, false) OR coalesce(longitude = 0, false))
),
cleaned AS (
    SELECT crag_id, sector_pos, route_pos, coalesce(sector_name, 'Main Area') AS sector_name, crag_name,
           county, country, rocktype, latitude, longitude, routes_count, route_name, type,
           CASE WHEN strpos(g, ' ') > 0 THEN substr(g, strpos(g, ' ') + 1) ELSE g END AS difficulty_grade,
           CASE WHEN strpos(g, ' ') > 0 THEN substr(g, 1, strpos(g, ' ') - 1) END AS safety_grade
    FROM desentineled
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)"""

EXTRACT_LOCATIONS_SQL = "WITH" + _EXTRACTED + "\nSELECT * FROM extracted"

FLATTEN_ROUTES_SQL = "WITH" + _FLAT + "\nSELECT * FROM flattened"

CLEAN_ROUTES_SQL = "WITH" + _CLEANED + "\nSELECT * FROM cleaned"

ROUTE_REJECTS_SQL = "WITH" + _FLAT + """
SELECT crag_id, sector_pos, route_pos, latitude, longitude,
       CASE WHEN coalesce(latitude = 0, false) OR coalesce(longitude = 0, false) THEN 'zero_coordinate'
            ELSE 'missing_coordinate' END AS reason
FROM flattened
WHERE coalesce(latitude = 0, false) OR coalesce(longitude = 0, false)
   OR latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)"""

ROUTES_COUNT_RECONCILE_SQL = "WITH" + _EXTRACTED + """,
counted AS (
    SELECT crag_id, routes_count AS stated,
           coalesce((SELECT sum(coalesce(len(s.routes), 0)) FROM unnest(sectors) AS t(s)), 0) AS nested
    FROM extracted
)
SELECT crag_id, stated, CAST(nested AS BIGINT) AS nested FROM counted
WHERE stated IS NULL OR stated <> nested"""

CATEGORY_DOMAIN_SQL = "WITH" + _CLEANED + """
SELECT 'rocktype' AS column_name, rocktype AS value, count(*) AS n_rows FROM cleaned
WHERE rocktype IS NOT NULL GROUP BY rocktype
UNION ALL
SELECT 'type', type, count(*) FROM cleaned WHERE type IS NOT NULL GROUP BY type"""

COUNTY_ROUTE_SUMMARY_SQL = "WITH" + _CLEANED + """
SELECT county, count(DISTINCT crag_id) AS crags, count(route_pos) AS routes,
       count(*) - count(route_pos) AS placeholders,
       (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude FROM cleaned c2
                              WHERE c2.county IS NOT DISTINCT FROM c.county)) AS coordinates
FROM cleaned c GROUP BY county"""

_DOMAINS = """
domains AS (
    SELECT DISTINCT CASE domain WHEN 'rock_type' THEN 'rocktype' WHEN 'climbing_type' THEN 'type' END
                    AS column_name, value
    FROM value_domains WHERE domain IN ('rock_type', 'climbing_type')
)"""

ENUM_VIOLATIONS_SQL = "WITH" + _CLEANED + "," + _DOMAINS + """,
checked AS (
    SELECT crag_id, sector_pos, route_pos, 'rocktype' AS column_name, rocktype AS value FROM cleaned
    UNION ALL
    SELECT crag_id, sector_pos, route_pos, 'type', type FROM cleaned
)
SELECT * FROM checked c
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM domains d WHERE d.column_name = c.column_name AND d.value = c.value)"""

DOMAIN_DIFFERENCE_SQL = "WITH" + _CLEANED + "," + _DOMAINS + """,
observed AS (
    SELECT DISTINCT 'rocktype' AS column_name, rocktype AS value FROM cleaned WHERE rocktype IS NOT NULL
    UNION
    SELECT DISTINCT 'type', type FROM cleaned WHERE type IS NOT NULL
)
SELECT column_name, value, 'unexpected' AS label FROM observed
WHERE (column_name, value) NOT IN (SELECT (column_name, value) FROM domains)
UNION ALL
SELECT column_name, value, 'missing' FROM domains
WHERE (column_name, value) NOT IN (SELECT (column_name, value) FROM observed)"""

VALUE_COUNTS_SQL = "WITH" + _CLEANED + """
SELECT 'country' AS column_name, country AS value, count(*) AS n_rows FROM cleaned GROUP BY country
UNION ALL SELECT 'county', county, count(*) FROM cleaned GROUP BY county
UNION ALL SELECT 'rocktype', rocktype, count(*) FROM cleaned GROUP BY rocktype
UNION ALL SELECT 'type', type, count(*) FROM cleaned GROUP BY type"""

EXPECT_CONSTANT_SQL = "WITH" + _CLEANED + """
SELECT 'country' AS column_name, 'England' AS value, count(*) AS element_count,
       count(*) FILTER (WHERE country IS DISTINCT FROM 'England') AS unexpected_count,
       count(*) FILTER (WHERE country IS DISTINCT FROM 'England') = 0 AS success
FROM cleaned"""

EXPECT_NOT_NULL_SQL = "WITH" + _CLEANED + """,
counts AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE routes_count IS NULL) AS routes_count,
           count(*) FILTER (WHERE crag_name IS NULL) AS crag_name,
           count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) AS longitude,
           count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) AS latitude
    FROM cleaned
)
SELECT c.column_name, n AS element_count, c.unexpected AS unexpected_count,
       CASE WHEN n = 0 THEN NULL ELSE 100.0 * c.unexpected / n END AS unexpected_percent,
       c.unexpected = 0 AS success
FROM counts, LATERAL (VALUES ('routes_count', routes_count), ('crag_name', crag_name),
                             ('longitude', longitude), ('latitude', latitude)) AS c(column_name, unexpected)"""

# ---------------------------------------------------------------- forecasts

_PLAN = _CLEANED + """,
plan AS (
    SELECT latitude, longitude, min(crag_id) AS first_crag_id,
           CAST(row_number() OVER (ORDER BY min(crag_id)) AS INTEGER) AS seq,
           CAST(count(DISTINCT crag_id) AS INTEGER) AS crag_count, count(*) AS route_rows
    FROM cleaned GROUP BY latitude, longitude
)"""


def _key(col: str) -> str:
    return f"CAST(round(CAST(CAST({col} AS FLOAT) AS DOUBLE) * 10000) AS BIGINT)"


FETCH_PLAN_SQL = "WITH" + _PLAN + "\nSELECT * FROM plan"

FIRST_N_COORDINATES_SQL = "WITH" + _PLAN + "\nSELECT latitude, longitude, seq FROM plan WHERE seq <= 50"

COORDINATE_KEY_SQL = "WITH" + _PLAN + f"""
SELECT latitude, longitude, {_key('latitude')} AS lat_key, {_key('longitude')} AS lon_key FROM plan"""

COORDINATE_KEY_COLLISIONS_SQL = "WITH" + _PLAN + f"""
SELECT {_key('latitude')} AS lat_key, {_key('longitude')} AS lon_key,
       CAST(count(*) AS INTEGER) AS coordinates, min(seq) AS min_seq
FROM plan GROUP BY ALL HAVING count(*) >= 2"""

_USABLE = """
responses AS (SELECT DISTINCT ON (response_id) * FROM forecast_responses),
usable AS (
    SELECT * FROM responses
    WHERE status = 200 AND interval_s > 0
      AND len(temperature_2m) = (time_end - time_start) // interval_s
      AND len(relative_humidity_2m) = (time_end - time_start) // interval_s
      AND len(precipitation) = (time_end - time_start) // interval_s
)"""

_HOURLY = _PLAN + "," + _USABLE + """,
latest AS (
    SELECT u.* FROM usable u SEMI JOIN plan p USING (latitude, longitude)
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY fetched_at DESC, response_id DESC) = 1
),
hourly AS (
    SELECT to_timestamp(time_start + (g.i - 1) * interval_s) AS date,
           CASE WHEN isnan(temperature_2m[g.i]) THEN NULL ELSE temperature_2m[g.i] END AS temperature_2m,
           CASE WHEN isnan(relative_humidity_2m[g.i]) THEN NULL ELSE relative_humidity_2m[g.i] END
               AS relative_humidity_2m,
           CASE WHEN isnan(precipitation[g.i]) THEN NULL ELSE precipitation[g.i] END AS precipitation,
           latitude, longitude
    FROM latest, unnest(range(1, len(temperature_2m) + 1)) AS g(i)
),
weather AS (
    SELECT date, temperature_2m AS temperature_c, relative_humidity_2m AS relative_humidity_percentage,
           precipitation AS precipitation_percentage, latitude, longitude
    FROM hourly
)"""

HOURLY_FORECASTS_SQL = "WITH" + _HOURLY + "\nSELECT * FROM hourly"

CLEAN_FORECASTS_SQL = "WITH" + _HOURLY + "\nSELECT * FROM weather"

FORECAST_LENGTH_REJECTS_SQL = "WITH" + _USABLE + """
SELECT response_id, latitude, longitude,
       CASE WHEN interval_s > 0 THEN (time_end - time_start) // interval_s END AS expected_hours,
       CAST(len(temperature_2m) AS INTEGER) AS temperature_len,
       CAST(len(relative_humidity_2m) AS INTEGER) AS humidity_len,
       CAST(len(precipitation) AS INTEGER) AS precipitation_len
FROM responses
WHERE status = 200 AND response_id NOT IN (SELECT response_id FROM usable)"""

FETCH_STATUS_SUMMARY_SQL = """
WITH responses AS (SELECT DISTINCT ON (response_id) * FROM forecast_responses)
SELECT status, count(*) AS responses, count(DISTINCT (latitude, longitude)) AS coordinates,
       sum(attempts) AS attempts,
       count(*) FILTER (WHERE epoch_us(stored_at) - epoch_us(fetched_at) > 86400000000) AS late
FROM responses GROUP BY status"""

RESPONSE_CACHE_TTL_SQL = "WITH" + _PLAN + """,
ok AS (
    SELECT latitude, longitude, max(fetched_at) AS last_ok_at FROM forecast_responses
    WHERE status = 200 AND fetched_at <= TIMESTAMPTZ '2026-03-14 01:00:00+00'
    GROUP BY latitude, longitude
)
SELECT p.latitude, p.longitude, p.seq, o.last_ok_at
FROM plan p LEFT JOIN ok o USING (latitude, longitude)
WHERE o.last_ok_at IS NULL OR o.last_ok_at <= TIMESTAMPTZ '2026-03-14 00:00:00+00'"""

FORECAST_PAGE_SQL = "WITH" + _HOURLY + """
SELECT p.seq, w.latitude, w.longitude, w.date, w.temperature_c, w.relative_humidity_percentage,
       w.precipitation_percentage
FROM weather w JOIN plan p USING (latitude, longitude)
WHERE p.seq > 0 AND p.seq <= 50"""

_ALL_HOURS = _USABLE + """,
hours AS (
    SELECT latitude, longitude, to_timestamp(time_start + (g.i - 1) * interval_s) AS date,
           CASE WHEN isnan(temperature_2m[g.i]) THEN NULL ELSE temperature_2m[g.i] END AS temperature_c,
           CASE WHEN isnan(relative_humidity_2m[g.i]) THEN NULL ELSE relative_humidity_2m[g.i] END
               AS relative_humidity_percentage,
           CASE WHEN isnan(precipitation[g.i]) THEN NULL ELSE precipitation[g.i] END AS precipitation_percentage,
           response_id, fetched_at, stored_at
    FROM usable, unnest(range(1, len(temperature_2m) + 1)) AS g(i)
)"""

LATEST_FORECAST_UPSERT_SQL = "WITH" + _ALL_HOURS + """
SELECT latitude, longitude, date, temperature_c, relative_humidity_percentage, precipitation_percentage,
       response_id
FROM hours
QUALIFY row_number() OVER (PARTITION BY latitude, longitude, date
                           ORDER BY fetched_at DESC, response_id DESC) = 1"""

# ---------------------------------------------------------------- weather

_GOOD = """(precipitation_percentage = 0 AND temperature_c BETWEEN 5 AND 25
            AND relative_humidity_percentage <= 80)"""

_GOOD_HOURS = _HOURLY + f""",
per_instant AS (
    SELECT {_key('latitude')} AS lat_key, {_key('longitude')} AS lon_key, date,
           bool_or(coalesce({_GOOD}, false)) AS good
    FROM weather GROUP BY ALL
),
good_hours AS (
    SELECT lat_key, lon_key, CAST(timezone('UTC', date) AS DATE) AS day,
           CAST(count(*) AS INTEGER) AS hours, CAST(count(*) FILTER (WHERE good) AS INTEGER) AS good_hours
    FROM per_instant GROUP BY ALL
),
crag_keys AS (
    SELECT crag_id, crag_name, county, {_key('latitude')} AS lat_key, {_key('longitude')} AS lon_key,
           count(route_pos) AS route_count
    FROM cleaned GROUP BY crag_id, crag_name, county, latitude, longitude
)"""

GOOD_HOURS_BY_COORDINATE_DAY_SQL = "WITH" + _GOOD_HOURS + "\nSELECT * FROM good_hours"

BEST_LOCATIONS_BY_DAY_SQL = "WITH" + _GOOD_HOURS + """
SELECT day, CAST(rank AS INTEGER) AS rank, crag_id, crag_name, county, good_hours, route_count FROM (
    SELECT g.day, c.crag_id, c.crag_name, c.county, g.good_hours, c.route_count,
           row_number() OVER (PARTITION BY g.day ORDER BY g.good_hours DESC, c.route_count DESC,
                              c.crag_id ASC) AS rank
    FROM crag_keys c JOIN good_hours g USING (lat_key, lon_key)
    WHERE g.good_hours > 0
) WHERE rank <= 5"""

COUNTY_WEATHER_OUTLOOK_SQL = "WITH" + _GOOD_HOURS + """
SELECT c.county, g.day, count(*) AS crags, count(*) FILTER (WHERE g.good_hours > 0) AS crags_with_good_hours,
       sum(g.good_hours) AS good_hours
FROM crag_keys c JOIN good_hours g USING (lat_key, lon_key)
GROUP BY c.county, g.day"""

DAILY_WEATHER_SUMMARY_SQL = "WITH" + _HOURLY + f"""
SELECT latitude, longitude, CAST(timezone('UTC', date) AS DATE) AS day, CAST(count(*) AS INTEGER) AS hours,
       min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c,
       avg(CAST(temperature_c AS DOUBLE)) AS mean_temp_c,
       sum(CAST(precipitation_percentage AS DOUBLE)) AS total_precipitation,
       max(relative_humidity_percentage) AS max_humidity,
       CAST(count(*) FILTER (WHERE coalesce({_GOOD}, false)) AS INTEGER) AS good_hours
FROM weather GROUP BY ALL"""

NEAREST_GOOD_WEATHER_CRAG_SQL = DAILY_WEATHER_SUMMARY_SQL.replace("\nSELECT", """,
summary AS (SELECT""", 1) + """),
days AS (
    SELECT DISTINCT crag_id, day, good_hours, latitude, longitude
    FROM cleaned JOIN summary USING (latitude, longitude)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
    SELECT a.crag_id, a.day, b.crag_id AS nearest_crag_id, b.good_hours,
           2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a.latitude - b.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS distance_km
    FROM days a JOIN days b ON a.day = b.day AND a.good_hours = 0 AND b.good_hours > 0
)
SELECT crag_id, day, nearest_crag_id, distance_km, good_hours FROM pairs
QUALIFY row_number() OVER (PARTITION BY crag_id, day ORDER BY round(distance_km, 9), nearest_crag_id) = 1"""

_COMPARED = ["country", "county", "direction", "is_hill", "latitude", "longitude", "name", "rocktype", "routes",
             "routes_count", "slug"]

CRAG_HISTORY_SQL = f"""
WITH records AS (SELECT DISTINCT ON (id, scraped_at) * FROM crags WHERE id IS NOT NULL),
compared AS (
    SELECT *, row_number() OVER w = 1 AS first, list_filter([{", ".join(
        f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _COMPARED)}],
        lambda c: c IS NOT NULL) AS changed
    FROM records WINDOW w AS (PARTITION BY id ORDER BY scraped_at)
)
SELECT id AS crag_id, CAST(row_number() OVER v AS INTEGER) AS version, scraped_at AS valid_from,
       lead(scraped_at) OVER v AS valid_to, CASE WHEN first THEN [] ELSE changed END AS changed_columns,
       name AS crag_name, county, country, rocktype, latitude, longitude, routes_count
FROM compared WHERE first OR len(changed) > 0 WINDOW v AS (PARTITION BY id ORDER BY scraped_at)"""

# ---------------------------------------------------------------- checks

EXPECT_NO_DUPLICATE_ROWS_SQL = "WITH" + _HOURLY + """
SELECT count(*) AS element_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weather))
       AS duplicate_rows,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM weather)) AS success
FROM weather"""

COORDINATE_LEFT_JOIN_SQL = "WITH" + _CLEANED + """,
ok AS (SELECT DISTINCT latitude, longitude FROM forecast_responses WHERE status = 200),
crag_counts AS (SELECT latitude, longitude, count(DISTINCT crag_id) AS crags FROM cleaned GROUP BY ALL)
SELECT o.latitude, o.longitude, c.crags IS NOT NULL AS matched, coalesce(c.crags, 0) AS crags
FROM ok o LEFT JOIN crag_counts c USING (latitude, longitude)"""

EXPECT_COORDINATE_COVERAGE_SQL = "WITH" + _CLEANED + """
SELECT latitude, longitude, count(DISTINCT response_id) AS responses
FROM forecast_responses f
WHERE status = 200
  AND NOT EXISTS (SELECT 1 FROM cleaned c WHERE c.latitude = f.latitude AND c.longitude = f.longitude)
GROUP BY latitude, longitude"""

# ---------------------------------------------------------------- upserts

CRAG_CATALOGUE_UPSERT_SQL = """
WITH versions AS (
    SELECT DISTINCT ON (id, scraped_at) id, scraped_at, name, slug, county, country, rocktype, latitude,
           longitude, routes_count,
           coalesce((SELECT sum(coalesce(len(s.routes), 0)) FROM unnest(routes.sectors) AS t(s)), 0) AS route_total
    FROM crags WHERE id IS NOT NULL
),
latest AS (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) = 1
),
stats AS (
    SELECT id, min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at,
           CAST(count(*) AS INTEGER) AS versions
    FROM versions GROUP BY id
)
SELECT l.id AS crag_id, l.name AS crag_name, l.slug, l.county, l.country, l.rocktype, l.latitude,
       l.longitude, l.routes_count, CAST(l.route_total AS BIGINT) AS route_total, s.versions,
       s.first_scraped_at, s.last_scraped_at
FROM latest l JOIN stats s USING (id)"""

# ---------------------------------------------------------------- warehouse

_DIMS = _HOURLY + "," + _DOMAINS + f""",
dim_routes AS (
    SELECT CAST(row_number() OVER (ORDER BY crag_id NULLS FIRST, sector_pos NULLS FIRST,
                                            route_pos NULLS FIRST) AS INTEGER) AS route_id,
           route_name, type AS climbing_type, safety_grade, difficulty_grade AS climbing_grade, sector_name,
           rocktype, CAST(longitude AS FLOAT) AS longitude, CAST(latitude AS FLOAT) AS latitude,
           CAST(routes_count AS INTEGER) AS route_count, country, county
    FROM cleaned c
    WHERE (rocktype IS NULL OR EXISTS (SELECT 1 FROM domains d WHERE d.column_name = 'rocktype'
                                                                   AND d.value = c.rocktype))
      AND (type IS NULL OR EXISTS (SELECT 1 FROM domains d WHERE d.column_name = 'type' AND d.value = c.type))
),
dim_weather AS (
    SELECT CAST(row_number() OVER (ORDER BY p.seq, w.date) AS INTEGER) AS weather_id,
           CAST(timezone('UTC', w.date) AS TIMESTAMP) AS date,
           CAST(round_even(w.precipitation_percentage, 0) AS INTEGER) AS precipitation_percentage,
           w.temperature_c, CAST(w.longitude AS FLOAT) AS longitude, CAST(w.latitude AS FLOAT) AS latitude,
           CAST(round_even(w.relative_humidity_percentage, 0) AS INTEGER) AS relative_humidity_percentage
    FROM weather w JOIN plan p USING (latitude, longitude)
)"""

DIM_ROUTES_SQL = "WITH" + _DIMS + "\nSELECT * FROM dim_routes"

DIM_HOURLY_WEATHER_SQL = "WITH" + _DIMS + "\nSELECT * FROM dim_weather"

FACT_ROWS_BY_KEY_SQL = "WITH" + _DIMS + f""",
r AS (SELECT {_key('latitude')} AS lat_key, {_key('longitude')} AS lon_key, count(*) AS routes
      FROM dim_routes GROUP BY ALL),
w AS (SELECT {_key('latitude')} AS lat_key, {_key('longitude')} AS lon_key, count(*) AS weather_rows
      FROM dim_weather GROUP BY ALL)
SELECT lat_key, lon_key, coalesce(routes, 0) AS routes, coalesce(weather_rows, 0) AS weather_rows,
       coalesce(routes, 0) * coalesce(weather_rows, 0) AS fact_rows
FROM r FULL OUTER JOIN w USING (lat_key, lon_key)"""

FACT_PREVIEW_SQL = "WITH" + _DIMS + f"""
SELECT r.route_id, w.weather_id, w.date, w.relative_humidity_percentage, w.temperature_c,
       w.precipitation_percentage
FROM dim_routes r JOIN dim_weather w
  ON {_key('r.latitude')} = {_key('w.latitude')} AND {_key('r.longitude')} = {_key('w.longitude')}
ORDER BY r.route_id, w.weather_id LIMIT 5"""

# ---------------------------------------------------------------- trips

_MATCH_CTES = """
req AS (
    SELECT request_id, lower(trim(county)) AS want_county,
           list_distinct(list_filter(list_transform(climbing_types, lambda x: lower(trim(x))), lambda x: x IS NOT NULL))
               AS want_types,
           list_distinct(list_filter(list_transform(rock_types, lambda x: lower(trim(x))), lambda x: x IS NOT NULL))
               AS want_rocks,
           list_distinct(list_filter(list_transform(grades, lambda x: lower(trim(x))), lambda x: x IS NOT NULL))
               AS want_grades
    FROM trip_requests
),
route_norm AS (
    SELECT crag_id, lower(trim(type)) AS t, lower(trim(rocktype)) AS r, lower(trim(county)) AS c,
           lower(trim(safety_grade)) AS s, lower(trim(difficulty_grade)) AS d
    FROM cleaned WHERE route_pos IS NOT NULL
),
matches AS (
    SELECT q.request_id, n.crag_id, count(*) AS matching_routes
    FROM req q JOIN route_norm n
      ON (coalesce(len(q.want_types), 0) = 0 OR list_contains(q.want_types, n.t))
     AND (coalesce(len(q.want_rocks), 0) = 0 OR list_contains(q.want_rocks, n.r))
     AND (coalesce(len(q.want_grades), 0) = 0 OR list_contains(q.want_grades, n.s)
          OR list_contains(q.want_grades, n.d))
     AND (q.want_county IS NULL OR q.want_county = n.c)
    GROUP BY q.request_id, n.crag_id
)"""

_MATCHES = _CLEANED + "," + _MATCH_CTES

ROUTES_BY_PREFERENCE_SQL = "WITH" + _MATCHES + "\nSELECT * FROM matches"

_FITTING = _HOURLY + "," + _MATCH_CTES + f""",
crag_key AS (
    SELECT DISTINCT crag_id, {_key('latitude')} AS lat_key, {_key('longitude')} AS lon_key FROM cleaned
),
keyed_weather AS (
    SELECT {_key('latitude')} AS lat_key, {_key('longitude')} AS lon_key, date, temperature_c,
           relative_humidity_percentage, precipitation_percentage
    FROM weather
),
fitting AS (
    SELECT DISTINCT m.request_id, m.crag_id, w.date, m.matching_routes
    FROM matches m
    JOIN trip_requests t USING (request_id)
    JOIN crag_key k USING (crag_id)
    JOIN keyed_weather w USING (lat_key, lon_key)
    WHERE t.end_at > t.start_at AND NOT coalesce(t.temp_min_c > t.temp_max_c, false)
      AND w.date >= t.start_at AND w.date < t.end_at
      AND (t.temp_min_c IS NULL OR coalesce(w.temperature_c >= t.temp_min_c, false))
      AND (t.temp_max_c IS NULL OR coalesce(w.temperature_c <= t.temp_max_c, false))
      AND (t.humidity_max_pct IS NULL OR coalesce(w.relative_humidity_percentage <= t.humidity_max_pct, false))
      AND (t.precipitation_max_mm IS NULL
           OR coalesce(w.precipitation_percentage <= t.precipitation_max_mm, false))
)"""

ROUTES_IN_GOOD_WEATHER_SQL = "WITH" + _FITTING + "\nSELECT * FROM fitting"

TRIP_RECOMMENDATIONS_SQL = "WITH" + _FITTING + """,
per_day AS (
    SELECT request_id, CAST(timezone('UTC', date) AS DATE) AS day, crag_id,
           CAST(count(*) AS INTEGER) AS good_hours, max(matching_routes) AS matching_routes
    FROM fitting GROUP BY ALL
),
ranked AS (
    SELECT p.*, row_number() OVER (PARTITION BY p.request_id, p.day
                                   ORDER BY good_hours DESC, matching_routes DESC, crag_id) AS rank,
           CASE WHEN t.top_k >= 1 THEN t.top_k ELSE 5 END AS k
    FROM per_day p JOIN trip_requests t USING (request_id)
)
SELECT request_id, day, CAST(rank AS INTEGER) AS rank, crag_id, good_hours, matching_routes
FROM ranked WHERE rank <= k"""


_WISHES = {"county": ["county"], "climbing_types": ["climbing_types"], "rock_types": ["rock_types"], "grades": ["grades"],
           "temperature": ["temp_min_c", "temp_max_c"], "humidity": ["humidity_max_pct"],
           "precipitation": ["precipitation_max_mm"]}


def _without(wish: str) -> str:
    """The fruitless requests that have a wish, without it and with ids of their own."""
    columns = _WISHES[wish]
    given = " OR ".join(f"len({c}) > 0" if c.endswith(("types", "grades")) else f"{c} IS NOT NULL" for c in columns)
    number = list(_WISHES).index(wish)
    return (f"SELECT * REPLACE (request_id * 7 + {number} AS request_id, {', '.join(f'NULL AS {c}' for c in columns)}) "
            f"FROM trip_requests WHERE ({given}) AND request_id NOT IN (SELECT request_id FROM fruitful)")


TRIP_RELAXATIONS_SQL = ("WITH fruitful AS MATERIALIZED (SELECT DISTINCT request_id FROM (" + ROUTES_IN_GOOD_WEATHER_SQL
                        + ")),\nrelaxed AS MATERIALIZED (" + "\nUNION ALL ".join(map(_without, _WISHES)) + "),"
                        + _FITTING.replace("trip_requests", "relaxed") + f"""
SELECT request_id // 7 AS request_id, {list(_WISHES)}[request_id % 7 + 1] AS wish,
       count(DISTINCT crag_id) AS crags, count(*) AS crag_hours
FROM fitting GROUP BY ALL""")


# ---------------------------------------------------------------- outlooks

FORECAST_GAP_FILL_SQL = "WITH" + _HOURLY + """,
lenders AS (
    SELECT * FROM weather WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
gaps AS (
    SELECT latitude, longitude FROM plan ANTI JOIN weather USING (latitude, longitude)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
    SELECT g.latitude, g.longitude, s.latitude AS source_latitude, s.longitude AS source_longitude,
           2 * 6371 * asin(least(1, sqrt(pow(sin(radians(g.latitude - s.latitude) / 2), 2)
               + cos(radians(g.latitude)) * cos(radians(s.latitude))
               * pow(sin(radians(g.longitude - s.longitude) / 2), 2)))) AS distance_km
    FROM gaps g, (SELECT DISTINCT latitude, longitude FROM lenders) s
),
borrowed AS (
    SELECT p.*, w.date, w.temperature_c, w.relative_humidity_percentage, w.precipitation_percentage
    FROM pairs p JOIN lenders w ON p.source_latitude = w.latitude AND p.source_longitude = w.longitude
    WHERE distance_km <= 25
    QUALIFY row_number() OVER (PARTITION BY p.latitude, p.longitude, w.date
                               ORDER BY round(distance_km, 9), source_latitude, source_longitude) = 1
)
SELECT latitude, longitude, date, temperature_c, relative_humidity_percentage, precipitation_percentage,
       latitude AS source_latitude, longitude AS source_longitude, CAST(0 AS DOUBLE) AS distance_km FROM weather
UNION ALL
SELECT latitude, longitude, date, temperature_c, relative_humidity_percentage, precipitation_percentage,
       source_latitude, source_longitude, distance_km FROM borrowed"""

GOOD_WEATHER_WINDOWS_SQL = "WITH" + _HOURLY + """,
marked AS (
    SELECT *, coalesce(temperature_c BETWEEN 5 AND 25 AND relative_humidity_percentage <= 80
                       AND precipitation_percentage <= 0, false) AS good,
           row_number() OVER (PARTITION BY latitude, longitude ORDER BY date) AS pos
    FROM weather
),
breaks AS (   -- the last row before each row after which no window goes on
    SELECT m.*, max(CASE WHEN NOT good OR later > INTERVAL 1 HOUR THEN pos END)
                OVER (PARTITION BY latitude, longitude ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS broken
    FROM (SELECT *, lead(date) OVER (PARTITION BY latitude, longitude ORDER BY pos) - date AS later FROM marked) m
),
windows AS (
    SELECT latitude, longitude, min(date) AS start_at, max(date) + INTERVAL 1 HOUR AS end_at,
           CAST(count(*) AS INTEGER) AS hours, min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c
    FROM breaks WHERE good GROUP BY latitude, longitude, broken
)
SELECT c.crag_id, start_at, end_at, hours, min_temp_c, max_temp_c
FROM windows JOIN (SELECT DISTINCT crag_id, latitude, longitude FROM cleaned) c USING (latitude, longitude)"""

GRADE_BAND_OUTLOOK_SQL = "WITH" + _GOOD_HOURS + f""",
banded AS (
    SELECT b.band, {_key('latitude')} AS lat_key, {_key('longitude')} AS lon_key
    FROM cleaned c LEFT JOIN grade_bands b ON b.grade = coalesce(c.safety_grade, c.difficulty_grade)
    WHERE route_pos IS NOT NULL
)
SELECT band, day, count(*) AS routes, count(*) FILTER (WHERE good_hours > 0) AS routes_with_good_hours,
       sum(good_hours) AS good_hours
FROM banded JOIN good_hours USING (lat_key, lon_key) GROUP BY band, day"""

FORECAST_DRIFT_BY_LEAD_SQL = "WITH" + _ALL_HOURS + """,
final AS (
    SELECT * FROM hours
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude, date
                               ORDER BY fetched_at DESC, response_id DESC) = 1
),
pairs AS (
    SELECT (epoch_us(date) - epoch_us(h.fetched_at)) // 86400000000 AS lead_days,
           CAST(f.temperature_c AS DOUBLE) - h.temperature_c AS change,
           (f.precipitation_percentage > 0) <> (h.precipitation_percentage > 0) AS rain
    FROM hours h JOIN final f USING (latitude, longitude, date)
    WHERE h.response_id <> f.response_id AND h.fetched_at <= date
)
SELECT CAST(lead_days AS INTEGER) AS lead_days, count(*) AS forecasts, avg(change) AS mean_change_c,
       avg(abs(change)) AS mean_abs_change_c, count(rain) AS rain_compared,
       count(*) FILTER (WHERE rain) AS rain_changed
FROM pairs GROUP BY 1"""

STALE_FORECAST_REPORT_SQL = "WITH" + _PLAN + "," + _USABLE + """,
latest AS (
    SELECT latitude, longitude, max(fetched_at) AS last_usable_at FROM usable
    WHERE fetched_at <= TIMESTAMPTZ '2026-03-14 01:00:00+00' GROUP BY latitude, longitude
)
SELECT latitude, longitude, seq, last_usable_at,
       CAST(row_number() OVER (ORDER BY last_usable_at, seq) AS INTEGER) AS priority
FROM plan JOIN latest USING (latitude, longitude)
WHERE last_usable_at < TIMESTAMPTZ '2026-03-13 01:00:00+00'"""

TRIP_WEATHER_ALERTS_SQL = "WITH" + _MATCHES + "," + _ALL_HOURS + """,
asked AS (
    SELECT t.*, h.latitude, h.longitude, h.date, h.fetched_at, h.response_id, h.stored_at <= t.created_at AS known,
           (t.temp_min_c IS NULL OR coalesce(h.temperature_c >= t.temp_min_c, false))
           AND (t.temp_max_c IS NULL OR coalesce(h.temperature_c <= t.temp_max_c, false))
           AND (t.humidity_max_pct IS NULL
                OR coalesce(h.relative_humidity_percentage <= t.humidity_max_pct, false))
           AND (t.precipitation_max_mm IS NULL
                OR coalesce(h.precipitation_percentage <= t.precipitation_max_mm, false)) AS fits
    FROM trip_requests t JOIN hours h ON h.date >= t.start_at AND h.date < t.end_at
),
before AS (
    SELECT request_id, latitude, longitude, date, fits FROM asked WHERE known
    QUALIFY row_number() OVER (PARTITION BY request_id, latitude, longitude, date
                               ORDER BY fetched_at DESC, response_id DESC) = 1
),
now AS (
    SELECT request_id, latitude, longitude, date, fits FROM asked
    QUALIFY row_number() OVER (PARTITION BY request_id, latitude, longitude, date
                               ORDER BY fetched_at DESC, response_id DESC) = 1
),
compared AS (
    SELECT request_id, latitude, longitude, CAST(count(*) AS INTEGER) AS known_hours,
           CAST(count(*) FILTER (WHERE b.fits) AS INTEGER) AS hours_before,
           CAST(count(*) FILTER (WHERE n.fits) AS INTEGER) AS hours_now
    FROM before b JOIN now n USING (request_id, latitude, longitude, date) GROUP BY ALL
)
SELECT m.request_id, m.crag_id, known_hours, hours_before, hours_now
FROM matches m JOIN (SELECT DISTINCT crag_id, latitude, longitude FROM cleaned) c USING (crag_id)
JOIN compared x ON x.request_id = m.request_id AND x.latitude = c.latitude AND x.longitude = c.longitude
WHERE hours_before <> hours_now"""


REFERENCE_SQL = {
    "extract_locations": EXTRACT_LOCATIONS_SQL,
    "flatten_routes": FLATTEN_ROUTES_SQL,
    "clean_routes": CLEAN_ROUTES_SQL,
    "route_rejects": ROUTE_REJECTS_SQL,
    "routes_count_reconcile": ROUTES_COUNT_RECONCILE_SQL,
    "category_domain": CATEGORY_DOMAIN_SQL,
    "county_route_summary": COUNTY_ROUTE_SUMMARY_SQL,
    "enum_violations": ENUM_VIOLATIONS_SQL,
    "domain_difference": DOMAIN_DIFFERENCE_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "expect_constant": EXPECT_CONSTANT_SQL,
    "expect_not_null": EXPECT_NOT_NULL_SQL,
    "fetch_plan": FETCH_PLAN_SQL,
    "first_n_coordinates": FIRST_N_COORDINATES_SQL,
    "coordinate_key": COORDINATE_KEY_SQL,
    "coordinate_key_collisions": COORDINATE_KEY_COLLISIONS_SQL,
    "hourly_forecasts": HOURLY_FORECASTS_SQL,
    "clean_forecasts": CLEAN_FORECASTS_SQL,
    "forecast_length_rejects": FORECAST_LENGTH_REJECTS_SQL,
    "fetch_status_summary": FETCH_STATUS_SUMMARY_SQL,
    "response_cache_ttl": RESPONSE_CACHE_TTL_SQL,
    "forecast_page": FORECAST_PAGE_SQL,
    "latest_forecast_upsert": LATEST_FORECAST_UPSERT_SQL,
    "good_hours_by_coordinate_day": GOOD_HOURS_BY_COORDINATE_DAY_SQL,
    "best_locations_by_day": BEST_LOCATIONS_BY_DAY_SQL,
    "county_weather_outlook": COUNTY_WEATHER_OUTLOOK_SQL,
    "daily_weather_summary": DAILY_WEATHER_SUMMARY_SQL,
    "expect_no_duplicate_rows": EXPECT_NO_DUPLICATE_ROWS_SQL,
    "coordinate_left_join": COORDINATE_LEFT_JOIN_SQL,
    "expect_coordinate_coverage": EXPECT_COORDINATE_COVERAGE_SQL,
    "crag_history": CRAG_HISTORY_SQL,
    "crag_catalogue_upsert": CRAG_CATALOGUE_UPSERT_SQL,
}
