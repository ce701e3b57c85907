"""SQL definitions (DuckDB dialect) stating what several queries return.

Each statement reads the raw input tables, registered as views under their
table names, and is the brute-force definition a query is tested against:
all pairs instead of the grid join, windows instead of combinable
aggregates. The XML and CSV loads have no SQL here; their tests compare with
a plain Python parser instead.
"""

# Supplier rows as loaded: strings trimmed of spaces, null tokens to NULL.
_SUPPLIERS = r"""
suppliers AS (
  SELECT supplierid,
         CASE WHEN trim(suppliername, ' ') IN ('', '\N', 'NULL') THEN NULL ELSE trim(suppliername, ' ') END AS suppliername,
         suppliercategoryid,
         CASE WHEN trim(phonenumber, ' ') IN ('', '\N', 'NULL') THEN NULL ELSE trim(phonenumber, ' ') END AS phonenumber,
         CASE WHEN trim(websiteurl, ' ') IN ('', '\N', 'NULL') THEN NULL ELSE trim(websiteurl, ' ') END AS websiteurl,
         CASE WHEN trim(postalpostalcode, ' ') IN ('', '\N', 'NULL') THEN NULL ELSE trim(postalpostalcode, ' ') END AS postalpostalcode,
         CASE WHEN trim(deliverypostalcode, ' ') IN ('', '\N', 'NULL') THEN NULL ELSE trim(deliverypostalcode, ' ') END AS deliverypostalcode,
         paymentdays,
         CAST(validfrom AS TIMESTAMP) AS validfrom
  FROM supplier_case
)"""

_ZIP5 = "lpad(substring(regexp_replace(trim(postalpostalcode, ' '), '[^0-9]', '', 'g'), 1, 5), 5, '0')"

# The gazetteer typed by its own header names.
_GAZETTEER = r"""
hdr AS (
  SELECT list_transform(string_split(line, chr(9)), lambda x: upper(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS names
  FROM zcta_lines WHERE line_no = 1
),
cells AS (
  SELECT l.line_no,
         list_transform(string_split(l.line, chr(9)),
                        lambda x: CASE WHEN regexp_replace(x, '^\s+|\s+$', '', 'g') IN ('', '\N', 'NULL') THEN NULL
                                  ELSE regexp_replace(x, '^\s+|\s+$', '', 'g') END) AS f,
         h.names
  FROM zcta_lines l, hdr h
  WHERE l.line_no > 1 AND regexp_replace(l.line, '^\s+|\s+$', '', 'g') <> ''
),
gazetteer AS (
  SELECT f[list_position(names, 'GEOID')] AS zcta5,
         f[list_position(names, 'GEOID')] AS geoid,
         CAST(f[list_position(names, 'ALAND')] AS BIGINT) AS land_area_m2,
         CAST(f[list_position(names, 'AWATER')] AS BIGINT) AS water_area_m2,
         CAST(f[list_position(names, 'ALAND_SQMI')] AS DOUBLE) AS land_area_sqmi,
         CAST(f[list_position(names, 'AWATER_SQMI')] AS DOUBLE) AS water_area_sqmi,
         TRY_CAST(f[list_position(names, 'INTPTLAT')] AS DOUBLE) AS centroid_lat,
         TRY_CAST(f[list_position(names, 'INTPTLONG')] AS DOUBLE) AS centroid_lon,
         CAST(f[list_position(names, 'ALAND_SQMI')] AS DOUBLE) + CAST(f[list_position(names, 'AWATER_SQMI')] AS DOUBLE)
           AS total_area_sqmi
  FROM cells
)"""

_CENTROIDS = """
centroids AS (
  SELECT lpad(trim(zcta5, ' '), 5, '0') AS zip, centroid_lat AS zip_lat, centroid_lon AS zip_lon
  FROM gazetteer WHERE zcta5 IS NOT NULL
)"""

_DISTINCT_ZIPS = f"""
zips AS (
  SELECT DISTINCT {_ZIP5} AS zip FROM suppliers
  WHERE postalpostalcode IS NOT NULL AND regexp_matches(postalpostalcode, '[0-9]')
)"""

_GEOCODE = """
geocode AS (SELECT z.zip, c.zip_lat, c.zip_lon FROM zips z JOIN centroids c ON c.zip = z.zip)"""

_STATIONS = """
stations AS (
  SELECT station_id, TRY_CAST(trim(latitude) AS DOUBLE) AS lat, TRY_CAST(trim(longitude) AS DOUBLE) AS lon
  FROM station_index WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)"""

# Every geocoded ZIP against every located station, ranked per ZIP.
_RANKED = """
pairs AS (
  SELECT g.zip, s.station_id,
         CASE WHEN g.zip_lat IS NULL OR g.zip_lon IS NULL OR s.lat IS NULL OR s.lon IS NULL THEN NULL
              ELSE 2 * 6371 * asin(CASE WHEN h > 1 THEN 1 ELSE h END) END AS dist
  FROM geocode g CROSS JOIN stations s,
       LATERAL (SELECT sqrt(pow(sin(radians(g.zip_lat - s.lat) / 2), 2)
                 + cos(radians(g.zip_lat)) * cos(radians(s.lat)) * pow(sin(radians(g.zip_lon - s.lon) / 2), 2)) AS h)
),
best AS (SELECT zip, station_id, min(dist) AS dist FROM pairs GROUP BY zip, station_id),
ranked AS (
  SELECT zip, station_id, dist,
         row_number() OVER (PARTITION BY zip ORDER BY dist ASC NULLS LAST, station_id) AS rn
  FROM best
)"""

_NEAREST = """
nearest AS (SELECT zip, station_id, dist AS dist_km FROM ranked WHERE rn = 1)"""

_ZIP_WEATHER = """
zip_weather AS (
  SELECT n.zip, w.observation_date AS wx_date, w.tmax AS high_temp
  FROM nearest n JOIN weather_daily w ON w.station_id = n.station_id
  WHERE w.tmax IS NOT NULL
)"""

SUPPLIER_ZIP5 = f"""WITH {_SUPPLIERS}
SELECT supplierid AS supplier_id, {_ZIP5} AS zip5
FROM suppliers WHERE postalpostalcode IS NOT NULL AND trim(postalpostalcode, ' ') <> ''
"""

SUPPLIER_DISTINCT_ZIPS = f"""WITH {_SUPPLIERS}, {_DISTINCT_ZIPS}
SELECT zip FROM zips
"""

GAZETTEER_LOAD = f"""WITH {_GAZETTEER}
SELECT * FROM gazetteer
"""

ZIP_CENTROIDS = f"""WITH {_GAZETTEER}, {_CENTROIDS}
SELECT * FROM centroids
"""

SUPPLIER_GEOCODE = f"""WITH {_SUPPLIERS}, {_GAZETTEER}, {_CENTROIDS}, {_DISTINCT_ZIPS}, {_GEOCODE}
SELECT * FROM geocode
"""

ZIP_STATION_NEAREST = f"""WITH {_SUPPLIERS}, {_GAZETTEER}, {_CENTROIDS}, {_DISTINCT_ZIPS}, {_GEOCODE}, {_STATIONS},
{_RANKED}, {_NEAREST}
SELECT * FROM nearest
"""

K_NEAREST_STATIONS = f"""WITH {_SUPPLIERS}, {_GAZETTEER}, {_CENTROIDS}, {_DISTINCT_ZIPS}, {_GEOCODE}, {_STATIONS},
{_RANKED}
SELECT zip, CAST(rn AS INTEGER) AS rank, station_id, dist AS dist_km FROM ranked WHERE rn <= 3
"""

NEAREST_DISTANCE_DISTRIBUTION = f"""WITH {_SUPPLIERS}, {_GAZETTEER}, {_CENTROIDS}, {_DISTINCT_ZIPS}, {_GEOCODE},
{_STATIONS}, {_RANKED}, {_NEAREST}
SELECT band, count(*) AS zip_count, max(dist_km) AS max_km FROM (
  SELECT dist_km, CASE WHEN dist_km IS NULL THEN 'unknown' WHEN dist_km < 10 THEN '0-10'
                       WHEN dist_km < 25 THEN '10-25' WHEN dist_km < 50 THEN '25-50'
                       WHEN dist_km < 100 THEN '50-100' WHEN dist_km < 500 THEN '100-500' ELSE '500+' END AS band
  FROM nearest) GROUP BY band
"""

SUPPLIER_ZIP_WEATHER = f"""WITH {_SUPPLIERS}, {_GAZETTEER}, {_CENTROIDS}, {_DISTINCT_ZIPS}, {_GEOCODE}, {_STATIONS},
{_RANKED}, {_NEAREST}, {_ZIP_WEATHER}
SELECT * FROM zip_weather
"""

WEATHER_DATE_COVERAGE = f"""WITH {_SUPPLIERS}, {_GAZETTEER}, {_CENTROIDS}, {_DISTINCT_ZIPS}, {_GEOCODE},
{_STATIONS}, {_RANKED}, {_NEAREST}, {_ZIP_WEATHER}
SELECT min(wx_date) AS first_date, max(wx_date) AS last_date, count(*) AS row_count FROM zip_weather
"""

ZIP_WEATHER_MONTHLY = f"""WITH {_SUPPLIERS}, {_GAZETTEER}, {_CENTROIDS}, {_DISTINCT_ZIPS}, {_GEOCODE},
{_STATIONS}, {_RANKED}, {_NEAREST}, {_ZIP_WEATHER}
SELECT zip, CAST(date_trunc('month', wx_date) AS DATE) AS month, count(*) AS obs_count, avg(high_temp) AS avg_high,
       min(high_temp) AS min_high, max(high_temp) AS max_high
FROM zip_weather GROUP BY ALL
"""

STATION_DATA_QUALITY = """
WITH per_day AS (
  SELECT station_id, observation_date, count(*) AS n FROM weather_daily
  WHERE observation_date IS NOT NULL GROUP BY ALL
), days AS (
  SELECT station_id, count(*) AS day_count, count(*) FILTER (WHERE n > 1) AS repeated_days,
         min(observation_date) AS first_date, max(observation_date) AS last_date
  FROM per_day GROUP BY station_id
), rows AS (
  SELECT station_id, count(*) AS row_count, count(*) FILTER (WHERE tmax IS NULL) AS null_tmax_rows
  FROM weather_daily GROUP BY station_id
)
SELECT r.station_id, r.row_count, coalesce(d.day_count, 0) AS day_count, coalesce(d.repeated_days, 0) AS repeated_days,
       r.null_tmax_rows, d.first_date, d.last_date,
       CAST(d.last_date - d.first_date + 1 - d.day_count AS BIGINT) AS missing_days,
       EXISTS (SELECT 1 FROM station_index s WHERE s.station_id = r.station_id) AS in_index
FROM rows r LEFT JOIN days d USING (station_id)
"""

WEATHER_GAPS = """
WITH days AS (SELECT DISTINCT station_id, observation_date FROM weather_daily WHERE observation_date IS NOT NULL),
lagged AS (
  SELECT station_id, observation_date,
         lag(observation_date) OVER (PARTITION BY station_id ORDER BY observation_date) AS prev
  FROM days
)
SELECT station_id, CAST(prev + 1 AS DATE) AS gap_start, CAST(observation_date - 1 AS DATE) AS gap_end,
       CAST(observation_date - prev - 1 AS INTEGER) AS gap_days
FROM lagged WHERE observation_date - prev > 1
"""

SUPPLIER_LATEST_VERSION = f"""WITH {_SUPPLIERS}
SELECT supplierid, suppliername, suppliercategoryid, phonenumber, websiteurl, postalpostalcode, deliverypostalcode,
       paymentdays, validfrom
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY supplierid
           ORDER BY validfrom DESC NULLS LAST, suppliername ASC NULLS LAST, suppliercategoryid ASC NULLS LAST,
                    phonenumber ASC NULLS LAST, websiteurl ASC NULLS LAST, postalpostalcode ASC NULLS LAST,
                    deliverypostalcode ASC NULLS LAST, paymentdays ASC NULLS LAST) AS rn
  FROM suppliers)
WHERE rn = 1
"""

SUPPLIER_ZIP_QUALITY = f"""WITH {_SUPPLIERS}, {_GAZETTEER}, {_CENTROIDS},
tagged AS (
  SELECT CASE WHEN postalpostalcode IS NULL THEN 'null'
              WHEN regexp_replace(postalpostalcode, '^\\s+|\\s+$', '', 'g') = '' THEN 'blank'
              WHEN NOT regexp_matches(postalpostalcode, '[0-9]') THEN 'no_digits'
              WHEN regexp_full_match(postalpostalcode, '[0-9]{{5}}') THEN 'zip5'
              WHEN regexp_full_match(postalpostalcode, '[0-9]{{5}}-[0-9]{{4}}') THEN 'zip_plus_4'
              WHEN regexp_full_match(postalpostalcode, '[0-9]{{1,4}}') THEN 'short'
              ELSE 'other' END AS category,
         CASE WHEN postalpostalcode IS NOT NULL AND trim(postalpostalcode, ' ') <> '' THEN {_ZIP5} END AS zip
  FROM suppliers
)
SELECT category, count(*) AS row_count,
       count(*) FILTER (WHERE category NOT IN ('null', 'blank') AND zip IN (SELECT zip FROM centroids)) AS geocoded
FROM tagged GROUP BY category
"""

SUPPLIER_GEOCODE_FAILURES = f"""WITH {_SUPPLIERS}, {_GAZETTEER}, {_CENTROIDS},
located AS (SELECT zip, bool_or(zip_lat IS NOT NULL AND zip_lon IS NOT NULL) AS has_point FROM centroids GROUP BY zip),
tagged AS (
  SELECT s.supplierid, s.postalpostalcode,
         CASE WHEN s.postalpostalcode IS NOT NULL AND trim(s.postalpostalcode, ' ') <> ''
                   AND regexp_matches(s.postalpostalcode, '[0-9]') THEN {_ZIP5} END AS zip5
  FROM suppliers s
)
SELECT t.supplierid, t.postalpostalcode, t.zip5,
       CASE WHEN t.postalpostalcode IS NULL OR trim(t.postalpostalcode, ' ') = '' THEN 'no_code'
            WHEN NOT regexp_matches(t.postalpostalcode, '[0-9]') THEN 'no_digits'
            WHEN l.zip IS NULL THEN 'unknown_zip'
            WHEN NOT l.has_point THEN 'no_centroid' END AS reason
FROM tagged t LEFT JOIN located l ON l.zip = t.zip5
WHERE t.postalpostalcode IS NULL OR trim(t.postalpostalcode, ' ') = '' OR NOT regexp_matches(t.postalpostalcode, '[0-9]')
   OR l.zip IS NULL OR NOT l.has_point
"""

WEATHER_COLUMN_BINDING = """
WITH cols AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'weather_daily'),
cands(role, cand, prio) AS (VALUES
  ('date', 'DATE', 1), ('date', 'OBSERVATION_DATE', 2), ('date', 'DAY', 3), ('date', 'OBS_DATE', 4),
  ('high', 'TMAX', 1), ('high', 'MAX_TEMP', 2), ('high', 'DAILY_MAX_TEMPERATURE', 3), ('high', 'TMAX_F', 4),
  ('high', 'TMAX_C', 5))
SELECT role, arg_min(c.column_name, prio) AS column_name
FROM cands JOIN cols c ON upper(c.column_name) = cands.cand GROUP BY role
"""
