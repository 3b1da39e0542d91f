"""Reference SQL (DuckDB dialect) stating what the flock jobs return.

Each constant computes the same table as the job of the same name in
``cormorant.plans.flock`` by brute force: every pair of birds of a snapshot is compared.
That is only affordable on small tables, which is what the tests use.
"""

_BIRDS = """
raw AS (
  SELECT * FROM flock_frames
  QUALIFY row_number() OVER (PARTITION BY run_id, frame, bird_id ORDER BY recorded_at) = 1
),
birds AS (
  SELECT run_id, frame, bird_id,
         pos[1]::DOUBLE AS x, pos[2]::DOUBLE AS y, pos[3]::DOUBLE AS z,
         CASE WHEN vok THEN vel[1]::DOUBLE END AS vx,
         CASE WHEN vok THEN vel[2]::DOUBLE END AS vy,
         CASE WHEN vok THEN vel[3]::DOUBLE END AS vz,
         recorded_at
  FROM (
    SELECT *,
      coalesce(vel IS NOT NULL AND len(vel) = 3
               AND list_bool_and(list_transform(vel, lambda e: coalesce(isfinite(e), false))), false) AS vok,
      coalesce(pos IS NOT NULL AND len(pos) = 3
               AND list_bool_and(list_transform(pos, lambda e: coalesce(isfinite(e), false))), false) AS pok
    FROM raw
  ) WHERE pok
),
pairs AS (
  SELECT a.run_id, a.frame, a.bird_id, b.bird_id AS other_id,
         a.x, a.y, a.z, b.x AS ox, b.y AS oy, b.z AS oz,
         sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)) AS distance
  FROM birds a JOIN birds b
    ON a.run_id = b.run_id AND a.frame = b.frame AND a.bird_id <> b.bird_id
),
close AS (SELECT * FROM pairs WHERE distance > 0 AND distance < 10),
nearest AS (
  SELECT * FROM pairs
  QUALIFY row_number() OVER (PARTITION BY run_id, frame, bird_id ORDER BY distance, other_id) = 1
),
sep AS (
  SELECT b.run_id, b.frame, b.bird_id, count(c.other_id)::BIGINT AS neighbors,
         coalesce(sum((c.x - c.ox) / (c.distance * c.distance)) / sum(1 / (c.distance * c.distance)), 0) AS sep_x,
         coalesce(sum((c.y - c.oy) / (c.distance * c.distance)) / sum(1 / (c.distance * c.distance)), 0) AS sep_y,
         coalesce(sum((c.z - c.oz) / (c.distance * c.distance)) / sum(1 / (c.distance * c.distance)), 0) AS sep_z
  FROM birds b LEFT JOIN close c USING (run_id, frame, bird_id)
  GROUP BY b.run_id, b.frame, b.bird_id
),
coh AS (
  SELECT b.run_id, b.frame, b.bird_id, n.other_id AS nearest_id, n.distance,
         n.distance > 20 AS isolated,
         CASE WHEN n.distance > 20 THEN (n.ox - n.x) * n.distance * n.distance WHEN n.distance IS NOT NULL THEN 0 END AS pull_x,
         CASE WHEN n.distance > 20 THEN (n.oy - n.y) * n.distance * n.distance WHEN n.distance IS NOT NULL THEN 0 END AS pull_y,
         CASE WHEN n.distance > 20 THEN (n.oz - n.z) * n.distance * n.distance WHEN n.distance IS NOT NULL THEN 0 END AS pull_z
  FROM birds b LEFT JOIN nearest n USING (run_id, frame, bird_id)
),
lead AS (
  SELECT b.run_id, b.frame, b.bird_id,
         sqrt((l.x - b.x) * (l.x - b.x) + (l.y - b.y) * (l.y - b.y) + (l.z - b.z) * (l.z - b.z)) AS distance,
         l.x - b.x AS tx, l.y - b.y AS ty, l.z - b.z AS tz
  FROM birds b JOIN birds l ON l.run_id = b.run_id AND l.frame = b.frame AND l.bird_id = 0
  WHERE b.bird_id <> 0
),
leadir AS (
  SELECT run_id, frame, bird_id, distance,
         CASE WHEN distance > 10 THEN tx / distance ELSE 0 END AS dir_x,
         CASE WHEN distance > 10 THEN ty / distance ELSE 0 END AS dir_y,
         CASE WHEN distance > 10 THEN tz / distance ELSE 0 END AS dir_z
  FROM lead
)
"""

RADIUS_NEIGHBOR_PAIRS_SQL = f"""
WITH {_BIRDS}
SELECT run_id, frame, bird_id, other_id, distance FROM close
"""

NEIGHBOR_COUNTS_SQL = f"""
WITH {_BIRDS}
SELECT run_id, frame, bird_id, neighbors FROM sep
"""

SEPARATION_OFFSET_SQL = f"""
WITH {_BIRDS}
SELECT run_id, frame, bird_id, neighbors, sep_x, sep_y, sep_z FROM sep
"""

NEAREST_OTHER_BIRD_SQL = f"""
WITH {_BIRDS}
SELECT run_id, frame, bird_id, nearest_id, distance, isolated, pull_x, pull_y, pull_z FROM coh
"""

ISOLATED_BIRDS_SQL = f"""
WITH {_BIRDS}
SELECT run_id, frame, bird_id, distance FROM coh WHERE distance > 20
"""

LEADER_DIRECTION_SQL = f"""
WITH {_BIRDS}
SELECT run_id, frame, bird_id, distance, dir_x, dir_y, dir_z FROM leadir
"""

SPEED_CLAMP_SQL = """
WITH raw AS (
  SELECT * FROM flock_frames
  WHERE coalesce(vel IS NOT NULL AND len(vel) = 3
                 AND list_bool_and(list_transform(vel, lambda e: coalesce(isfinite(e), false))), false)
  QUALIFY row_number() OVER (PARTITION BY run_id, frame, bird_id ORDER BY recorded_at) = 1
),
s AS (
  SELECT run_id, frame, bird_id, vel[1]::DOUBLE AS vx, vel[2]::DOUBLE AS vy, vel[3]::DOUBLE AS vz,
         sqrt(vel[1] * vel[1] + vel[2] * vel[2] + vel[3] * vel[3]) AS speed
  FROM raw
),
f AS (
  SELECT *, CASE WHEN speed < 1e-10 THEN 0.0 WHEN speed < 10 THEN 10 / speed
                 WHEN speed > 30 THEN 30 / speed ELSE 1.0 END AS k
  FROM s
)
SELECT run_id, frame, bird_id, speed, vx * k AS vx, vy * k AS vy, vz * k AS vz FROM f
"""

FLOCK_CENTROID_PER_FRAME_SQL = f"""
WITH {_BIRDS}
SELECT run_id, frame, count(*)::BIGINT AS birds, avg(x) AS cx, avg(y) AS cy, avg(z) AS cz,
       avg(sqrt(vx * vx + vy * vy + vz * vz)) AS mean_speed
FROM birds GROUP BY run_id, frame
"""

FLOCK_UPDATE_STEP_SQL = f"""
WITH {_BIRDS},
w AS (
  SELECT b.run_id, b.frame, b.bird_id, b.x, b.y, b.z,
         b.vx + coalesce(l.dir_x, 0) + coalesce(c.pull_x, 0) + s.sep_x AS wx,
         b.vy + coalesce(l.dir_y, 0) + coalesce(c.pull_y, 0) + s.sep_y AS wy,
         b.vz + coalesce(l.dir_z, 0) + coalesce(c.pull_z, 0) + s.sep_z AS wz
  FROM birds b
  LEFT JOIN leadir l USING (run_id, frame, bird_id)
  LEFT JOIN coh c USING (run_id, frame, bird_id)
  JOIN sep s USING (run_id, frame, bird_id)
  WHERE b.bird_id <> 0 AND b.vx IS NOT NULL
),
n AS (SELECT *, sqrt(wx * wx + wy * wy + wz * wz) AS len FROM w),
k AS (
  SELECT *, CASE WHEN len < 1e-10 THEN 0.0 WHEN len < 10 THEN 10 / len
                 WHEN len > 30 THEN 30 / len ELSE 1.0 END AS f
  FROM n
)
SELECT run_id, frame, bird_id,
       x + 0.25 * (wx * f) AS x, y + 0.25 * (wy * f) AS y, z + 0.25 * (wz * f) AS z,
       wx * f AS vx, wy * f AS vy, wz * f AS vz
FROM k
"""
