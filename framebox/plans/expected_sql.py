"""Reference SQL for the query jobs, written for DuckDB over the stored tables.

Each constant states in plain SQL what the job of the same name returns with
its default parameters, reading views named after the tables (``frames``,
``boxes``, ``class_labels``, ...). Tests run both and compare the rows. Jobs
whose result is open by design (random folds, sketches, clock times, generated
ids) have no constant.
"""

from __future__ import annotations

_IMAGE = "'train_images/100000.tif'"
_NAMES = "('Lorry', 'Compact Car')"

_IMAGE_BOXES = f"""
    SELECT b.*, f.image FROM boxes b JOIN frames f ON f.id = b.frame_id WHERE f.image = {_IMAGE}
"""
_KNOWN_IMAGE_BOXES = f"""
    SELECT ib.*, c.label_name FROM ({_IMAGE_BOXES}) ib JOIN class_labels c ON c.id = ib.type_id
"""

ONE_BOX_PER_FRAME = """
SELECT * FROM boxes QUALIFY row_number() OVER (PARTITION BY frame_id ORDER BY id) = 1
"""

ONE_BOX_PER_CLASS = """
SELECT * FROM boxes QUALIFY row_number() OVER (PARTITION BY type_id ORDER BY id) = 1
"""

CLASS_COUNT = "SELECT CAST(count(DISTINCT type_id) AS BIGINT) AS n_classes FROM boxes"

IMAGE_BOX_COUNT = f"SELECT CAST(count(*) AS BIGINT) AS n_boxes FROM ({_IMAGE_BOXES})"

IMAGE_CLASS_COUNT = f"SELECT CAST(count(DISTINCT type_id) AS BIGINT) AS n_classes FROM ({_IMAGE_BOXES})"

IMAGE_CLASS_EXAMPLES = f"""
SELECT frame_id, image, label_name, bounds FROM ({_KNOWN_IMAGE_BOXES})
QUALIFY row_number() OVER (PARTITION BY type_id ORDER BY id) = 1
"""

IMAGE_BOXES = f"SELECT image, label_name, bounds FROM ({_KNOWN_IMAGE_BOXES})"

IMAGE_CLASS_HISTOGRAM = f"""
SELECT label_name, CAST(count(*) AS BIGINT) AS n_boxes FROM ({_KNOWN_IMAGE_BOXES})
GROUP BY label_name ORDER BY n_boxes, label_name
"""

IMAGE_BOXES_BY_LABEL = f"""
SELECT image, label_name, bounds FROM ({_KNOWN_IMAGE_BOXES}) WHERE label_name IN {_NAMES}
ORDER BY label_name, id
"""

IMAGE_BOXES_BY_AREA = f"""
SELECT image, label_name, bounds FROM ({_KNOWN_IMAGE_BOXES}) WHERE label_name IN {_NAMES}
ORDER BY (bounds.x2 - bounds.x1) * (bounds.y2 - bounds.y1) NULLS LAST, id
"""

BOXES_AT_POINT = f"""
SELECT image, label_name, bounds FROM ({_KNOWN_IMAGE_BOXES})
WHERE label_name IN {_NAMES} AND bounds.x1 < 630 AND 630 < bounds.x2 AND bounds.y1 < 1267 AND 1267 < bounds.y2
ORDER BY (bounds.x2 - bounds.x1) * (bounds.y2 - bounds.y1) NULLS LAST, id
"""

BOXES_IN_WINDOW = f"""
SELECT ib.id AS box_id, ib.type_id, c.label_name, ib.bounds
FROM ({_IMAGE_BOXES}) ib LEFT JOIN class_labels c ON c.id = ib.type_id
WHERE bounds IS NOT NULL AND least(greatest(bounds.x1, bounds.x2), 800) - greatest(least(bounds.x1, bounds.x2), 500) > 0
  AND least(greatest(bounds.y1, bounds.y2), 1400) - greatest(least(bounds.y1, bounds.y2), 1100) > 0
"""

CLASS_HISTOGRAM = """
SELECT b.type_id, c.label_name, CAST(count(*) AS BIGINT) AS n_boxes
FROM boxes b LEFT JOIN class_labels c ON c.id = b.type_id GROUP BY b.type_id, c.label_name
"""

BOXES_PER_FRAME = """
SELECT f.id AS frame_id, f.image, CAST(count(b.id) AS BIGINT) AS n_boxes
FROM frames f LEFT JOIN boxes b ON b.frame_id = f.id GROUP BY f.id, f.image
"""

FRAMES_WITHOUT_BOXES = """
SELECT f.id AS frame_id, f.image, coalesce(map_contains(f.partitions, 'active'), false) AS active
FROM frames f WHERE NOT EXISTS (SELECT 1 FROM boxes b WHERE b.frame_id = f.id)
"""

BOX_SIZE_STATS_BY_CLASS = """
WITH s AS (
  SELECT type_id, abs(bounds.x2 - bounds.x1) AS w, abs(bounds.y2 - bounds.y1) AS h FROM boxes
  WHERE type_id IS NOT NULL AND bounds IS NOT NULL)
SELECT s.type_id, c.label_name, CAST(count(*) AS BIGINT) AS n_boxes, min(w * h) AS min_area, max(w * h) AS max_area,
       avg(w * h) AS mean_area, avg(w) AS mean_width, avg(h) AS mean_height
FROM s LEFT JOIN class_labels c ON c.id = s.type_id GROUP BY s.type_id, c.label_name
"""

UNKNOWN_CLASS_BOXES = """
SELECT type_id, CAST(count(*) AS BIGINT) AS n_boxes, CAST(count(DISTINCT frame_id) AS BIGINT) AS n_frames
FROM boxes WHERE type_id IS NOT NULL AND type_id NOT IN (SELECT id FROM class_labels) GROUP BY type_id
"""

CLASS_COOCCURRENCE = """
WITH p AS (SELECT DISTINCT frame_id, type_id FROM boxes WHERE frame_id IS NOT NULL AND type_id IS NOT NULL)
SELECT a.type_id AS type_a, b.type_id AS type_b, CAST(count(*) AS BIGINT) AS n_frames
FROM p a JOIN p b ON a.frame_id = b.frame_id AND a.type_id < b.type_id GROUP BY 1, 2
"""

MOST_CROWDED_FRAMES = f"""
SELECT CAST(row_number() OVER (ORDER BY n_boxes DESC, frame_id) AS INTEGER) AS rank, frame_id, image, n_boxes
FROM ({BOXES_PER_FRAME}) ORDER BY n_boxes DESC, frame_id LIMIT 10
"""

BOX_CENTER_DENSITY = """
SELECT frame_id, CAST(floor((bounds.x1 + bounds.x2) / 2 / 256) AS INTEGER) AS cell_x,
       CAST(floor((bounds.y1 + bounds.y2) / 2 / 256) AS INTEGER) AS cell_y, CAST(count(*) AS BIGINT) AS n_boxes
FROM boxes WHERE frame_id IS NOT NULL AND bounds IS NOT NULL GROUP BY 1, 2, 3
"""

BOX_MEASURES = """
SELECT id, bounds.x2 - bounds.x1 AS width, bounds.y2 - bounds.y1 AS height,
       (bounds.x2 - bounds.x1) * (bounds.y2 - bounds.y1) AS area FROM boxes
"""

BOUNDS_AS_POLYGONS = """
SELECT id, CASE WHEN bounds IS NOT NULL THEN [[bounds.x1, bounds.y1], [bounds.x1, bounds.y2], [bounds.x2, bounds.y2],
       [bounds.x2, bounds.y1], [bounds.x1, bounds.y1]] END AS ring FROM boxes
"""

REVERSED_CORNER_BOXES = """
SELECT id, frame_id, bounds,
       {'x1': least(bounds.x1, bounds.x2), 'y1': least(bounds.y1, bounds.y2),
        'x2': greatest(bounds.x1, bounds.x2), 'y2': greatest(bounds.y1, bounds.y2)} AS normalised
FROM boxes WHERE bounds IS NOT NULL AND (bounds.x2 < bounds.x1 OR bounds.y2 < bounds.y1)
"""

FRAME_GEO_EXTENT = """
WITH p AS (SELECT frame_id, id, unnest(flatten(footprint.coordinates)) AS pt FROM boxes
           WHERE frame_id IS NOT NULL AND footprint IS NOT NULL)
SELECT frame_id, min(pt[1]) AS min_lon, min(pt[2]) AS min_lat, max(pt[1]) AS max_lon, max(pt[2]) AS max_lat,
       CAST(count(DISTINCT id) AS BIGINT) AS n_boxes FROM p GROUP BY frame_id
"""

FRAME_CLASS_SETS = """
SELECT f.id AS frame_id,
       coalesce((SELECT list_sort(list(DISTINCT b.type_id)) FROM boxes b JOIN class_labels c ON c.id = b.type_id
                 WHERE b.frame_id = f.id), []::INTEGER[]) AS class_ids
FROM frames f
"""

DUPLICATE_IMAGE_PATHS = """
SELECT image, CAST(count(*) AS BIGINT) AS n_frames, list_sort(list(id)) AS frame_ids FROM frames
GROUP BY image HAVING count(*) > 1
"""

EXPAND_ASSOCIATED_IMAGES = """
SELECT id AS frame_id, CAST(generate_subscripts(string_split(image, ';'), 1) AS INTEGER) AS pos,
       unnest(string_split(image, ';')) AS image_part FROM frames
"""

_ACTIVE = "coalesce(map_contains(partitions, 'active'), false)"


def _pct(a: str, b: str) -> str:
    return f"CASE WHEN {b} > 0 THEN printf('%.1f%%', {a} / {b} * 100) ELSE '0%' END"


ACTIVE_SUMMARY = f"""
SELECT n_active, n_total, {_pct('n_active', 'n_total')} AS percentage FROM (
  SELECT CAST(count(*) FILTER (WHERE {_ACTIVE}) AS BIGINT) AS n_active, CAST(count(*) AS BIGINT) AS n_total FROM frames)
"""

_LABEL_ROWS = """
SELECT name AS namespace, impl_version, summary, labels, CAST(pos AS INTEGER) AS label_pos, labels[pos] AS label
FROM namespaces, generate_series(1, len(labels)) AS g(pos)
"""

ENUM_SUMMARY = f"""
WITH l AS ({_LABEL_ROWS}), c AS (
  SELECT l.namespace, l.label_pos, l.label,
    CAST((SELECT count(*) FROM frames WHERE {_ACTIVE} AND partitions[l.namespace] = l.label) AS BIGINT) AS n_active,
    CAST((SELECT count(*) FROM frames WHERE {_ACTIVE} AND map_contains(partitions, l.namespace)) AS BIGINT) AS n_total
  FROM l WHERE l.summary AND l.impl_version = 2)
SELECT namespace, label_pos, label, n_active, n_total, {_pct('n_active', 'n_total')} AS percentage FROM c
"""

TAG_SUMMARY = f"""
WITH l AS ({_LABEL_ROWS}), c AS (
  SELECT l.namespace, l.label_pos, l.label,
    CAST((SELECT count(*) FROM frames WHERE {_ACTIVE} AND map_contains(partitions, l.label)) AS BIGINT) AS n_active,
    CAST((SELECT count(*) FROM frames WHERE {_ACTIVE}
          AND len(list_intersect(map_keys(partitions), l.labels)) > 0) AS BIGINT) AS n_total
  FROM l WHERE l.summary AND coalesce(l.impl_version, 0) <> 2 AND l.namespace <> 'active')
SELECT namespace, label_pos, label, n_active, n_total, {_pct('n_active', 'n_total')} AS percentage FROM c
"""

SPLIT_SUMMARY = f"""
WITH l AS ({_LABEL_ROWS}), c AS (
  SELECT l.namespace, coalesce(l.impl_version >= 2, false) AS namespaced, l.label_pos, l.label,
    CAST(CASE WHEN l.impl_version = 2
      THEN (SELECT count(*) FROM frames WHERE {_ACTIVE} AND partitions[l.namespace] = l.label)
      ELSE (SELECT count(*) FROM frames WHERE {_ACTIVE} AND map_contains(partitions, l.label)) END AS BIGINT) AS n_active,
    CAST(CASE WHEN l.impl_version = 2
      THEN (SELECT count(*) FROM frames WHERE {_ACTIVE} AND map_contains(partitions, l.namespace))
      WHEN l.namespace <> 'active'
      THEN (SELECT count(*) FROM frames WHERE {_ACTIVE} AND len(list_intersect(map_keys(partitions), l.labels)) > 0)
      ELSE (SELECT count(*) FROM frames) END AS BIGINT) AS n_total
  FROM l WHERE l.summary)
SELECT namespace, namespaced, label_pos, label, n_active, n_total, {_pct('n_active', 'n_total')} AS percentage FROM c
"""

ENUM_TOTALS = f"""
WITH l AS ({_LABEL_ROWS})
SELECT l.namespace, l.label_pos, l.label,
  CAST((SELECT count(*) FROM frames WHERE partitions[l.namespace] = l.label) AS BIGINT) AS n_frames
FROM l WHERE l.impl_version = 2
"""

FRAMES_IN_SPLIT = f"""
SELECT f.id AS frame_id, f.image, f.ptr FROM frames f, namespaces n
WHERE n.name = 'fold' AND list_contains(n.labels, 'B') AND {_ACTIVE}
  AND CASE WHEN n.impl_version = 2 THEN coalesce(f.partitions['fold'] = 'B', false)
           ELSE coalesce(map_contains(f.partitions, 'B'), false) END
"""

_ENTRIES = "SELECT id AS frame_id, {active} AS active, unnest(map_keys(partitions)) AS key, unnest(map_values(partitions)) AS value FROM frames".format(
    active=_ACTIVE
)

TAG_KEY_PROFILE = f"""
SELECT key AS tag_key, CAST(count(*) AS BIGINT) AS n_frames, CAST(count(*) FILTER (WHERE active) AS BIGINT) AS n_active,
       CAST(count(DISTINCT value) AS BIGINT) AS n_values FROM ({_ENTRIES}) GROUP BY key
"""

UNREGISTERED_TAG_VALUES = f"""
SELECT n.name AS namespace, e.value, CAST(count(*) AS BIGINT) AS n_frames
FROM ({_ENTRIES}) e JOIN namespaces n ON n.impl_version = 2 AND e.key = n.name
WHERE e.value IS NULL OR NOT list_contains(n.labels, e.value)
GROUP BY 1, 2
"""

NAMESPACE_OBSERVED_LABELS = f"""
WITH o AS (SELECT DISTINCT key, value FROM ({_ENTRIES})),
u AS (SELECT n.name, unnest(n.labels) AS v FROM namespaces n
      UNION SELECT n.name, o.value FROM namespaces n JOIN o ON o.key = n.name)
SELECT n.name AS namespace,
  (SELECT CASE WHEN count(*) > 0 THEN list_sort(list(DISTINCT v), 'ASC', 'NULLS LAST')
               || CASE WHEN bool_or(v IS NULL) THEN [NULL::VARCHAR] ELSE [] END END
   FROM u WHERE u.name = n.name) AS merged_labels
FROM namespaces n
"""

SET_FRAME_TAG = """
SELECT id, image, class_label, ptr,
  CASE WHEN coalesce(partitions['fold'] = 'A', false)
       THEN map_concat(map_from_entries(list_filter(map_entries(partitions), lambda e: e.key <> 'review')), MAP {'review': 'done'})
       ELSE partitions END AS partitions
FROM frames
"""

_QUALIFYING = """
SELECT substr(path, 20) AS image, split_part(substr(path, 20), '/', 1) AS folder, length,
       CAST(modification_time AS TIMESTAMP) AS modification_time
FROM image_listing
WHERE starts_with(path, 'file:/data/imagery/')
  AND regexp_matches(substr(path, 20), '^(train_images|val_images)/[^/]+$')
  AND ends_with(path, '.tif') AND NOT starts_with(split_part(substr(path, 20), '/', 2), '.')
"""

LIST_IMAGE_FILES = f"SELECT image, folder, length, modification_time FROM ({_QUALIFYING})"

_PARTS = "SELECT id AS frame_id, unnest(string_split(image, ';')) AS image_part FROM frames"

CATALOG_LISTING_DIFF = f"""
SELECT DISTINCT q.image, 'new' AS status, CAST(NULL AS BIGINT) AS n_frames FROM ({_QUALIFYING}) q
WHERE q.image NOT IN (SELECT image_part FROM ({_PARTS}))
UNION ALL
SELECT image_part AS image, 'missing' AS status, CAST(count(*) AS BIGINT) AS n_frames FROM ({_PARTS})
WHERE image_part NOT IN (SELECT image FROM ({_QUALIFYING})) GROUP BY image_part
"""

_CHECKS = r"""
  CASE WHEN type_id IS NOT NULL AND (NOT regexp_matches(trim(type_id), '^[+-]?[0-9]+$') OR TRY_CAST(trim(type_id) AS INTEGER) IS NULL) THEN 'bad_type_id'
       WHEN bounds_imcoords IS NOT NULL AND NOT regexp_matches(bounds_imcoords, '^ *[+-]?[0-9]+ *, *[+-]?[0-9]+ *, *[+-]?[0-9]+ *, *[+-]?[0-9]+ *$') THEN 'bad_bounds'
       WHEN geometry IS NOT NULL AND coalesce(json_extract_string(TRY_CAST(geometry AS JSON), '$.type') NOT IN ('Point', 'Polygon'), true) THEN 'bad_geometry'
  END
"""

QUARANTINE_BAD_ANNOTATIONS = f"""
SELECT * EXCLUDE (r, known), coalesce(r, CASE WHEN image_id IS NULL THEN 'no_image' WHEN NOT known THEN 'no_frame' END) AS reason
FROM (
  SELECT a.*, {_CHECKS} AS r,
         ('train_images/' || a.image_id) IN (SELECT image FROM frames) AS known
  FROM annotations a)
WHERE coalesce(r, CASE WHEN image_id IS NULL THEN 'no_image' WHEN NOT known THEN 'no_frame' END) IS NOT NULL
"""

DUPLICATE_ANNOTATIONS = """
SELECT *, CAST(count(*) AS BIGINT) AS n_copies FROM annotations GROUP BY ALL HAVING count(*) > 1
"""

_DAY = r"CAST(strptime(replace(ingest_time, '+00', ''), '%Y/%m/%d %H:%M:%S.%g') AS DATE)"

ANNOTATOR_DAILY_ACTIVITY = f"""
SELECT edited_by, {_DAY} AS day, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT feature_id) AS BIGINT) AS n_features,
       CAST(count(DISTINCT image_id) AS BIGINT) AS n_images
FROM annotations GROUP BY 1, 2
"""

PREVIEW_GEOJSON_DOCS = """
WITH d AS (SELECT doc_id, TRY_CAST(body AS JSON) AS j FROM geojson_docs),
f AS (SELECT doc_id, CAST(i - 1 AS INTEGER) AS feature_pos, j -> ('$.features[' || (i - 1) || ']') AS ft
      FROM d, generate_series(1, CAST(coalesce(json_array_length(j, '$.features'), 0) AS BIGINT)) AS g(i)
      WHERE j IS NOT NULL)
SELECT doc_id, feature_pos, ft ->> '$.properties.image_id' AS image_id, ft ->> '$.properties.type_id' AS type_id,
       ft ->> '$.properties.cat_id' AS cat_id, ft ->> '$.properties.bounds_imcoords' AS bounds_imcoords,
       ft ->> '$.properties.edited_by' AS edited_by, ft ->> '$.properties.ingest_time' AS ingest_time,
       TRY_CAST(ft ->> '$.properties.feature_id' AS BIGINT) AS feature_id, ft ->> '$.geometry.type' AS geometry_type
FROM f
"""

_DISTINCT_PIXELS = "SELECT DISTINCT segment_id, frame_id, size_class, x, y FROM segment_pixels"
_CENTROIDS = f"""
SELECT segment_id, frame_id, size_class, count(*) AS n,
       CAST(round_even(avg(x), 0) AS INTEGER) AS cx, CAST(round_even(avg(y), 0) AS INTEGER) AS cy
FROM ({_DISTINCT_PIXELS}) GROUP BY 1, 2, 3
"""

SEGMENT_MOMENTS = f"""
SELECT segment_id, frame_id, size_class, CAST(n AS FLOAT) AS area, cx AS centroid_abs_x, cy AS centroid_abs_y
FROM ({_CENTROIDS})
"""

_MATCHES_KEYED = f"""
SELECT c.segment_id, c.frame_id, c.size_class, b.id AS box_id, b.type_id, (b.bounds.x2 - b.bounds.x1) * (b.bounds.y2 - b.bounds.y1) AS box_area
FROM ({_CENTROIDS}) c JOIN boxes b ON b.frame_id = c.frame_id
  AND b.bounds.x1 < c.cx AND c.cx < b.bounds.x2 AND b.bounds.y1 < c.cy AND c.cy < b.bounds.y2
"""

CENTROID_BOX_MATCHES = f"SELECT segment_id, box_id, type_id, box_area FROM ({_MATCHES_KEYED})"

_LABELLED = f"""
SELECT c.*, m.class_label, CAST(coalesce(m.k, 0) AS INTEGER) AS class_label_multiplicity FROM ({_CENTROIDS}) c
LEFT JOIN (SELECT segment_id, frame_id, size_class, arg_min_null(type_id, (box_area, box_id)) AS class_label, count(*) AS k
           FROM ({_MATCHES_KEYED}) GROUP BY 1, 2, 3) m
  ON m.segment_id = c.segment_id AND m.frame_id = c.frame_id AND m.size_class = c.size_class
"""

LABEL_SEGMENT_CENTROIDS = f"""
SELECT segment_id, frame_id, size_class, cx AS centroid_x, cy AS centroid_y, CAST(class_label AS INTEGER) AS class_label,
       class_label_multiplicity FROM ({_LABELLED})
"""

SEGMENT_LABEL_DISTRIBUTION = f"""
SELECT CAST(class_label AS INTEGER) AS class_label, CAST(count(*) AS BIGINT) AS n_segments,
       CAST(count(*) FILTER (WHERE class_label_multiplicity > 1) AS BIGINT) AS n_multi,
       avg(class_label_multiplicity) AS mean_multiplicity
FROM ({_LABELLED}) GROUP BY 1
"""

VALIDATE_UNIQUE_KEYS = """
SELECT 'frames' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_rows FROM frames GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'boxes', 'id', CAST(id AS VARCHAR), count(*) FROM boxes GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'class_labels', 'id', CAST(id AS VARCHAR), count(*) FROM class_labels GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'namespaces', 'id', CAST(id AS VARCHAR), count(*) FROM namespaces GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'namespaces', 'name', name, count(*) FROM namespaces GROUP BY name HAVING count(*) > 1 OR name IS NULL
"""

FIND_ORPHAN_REFERENCES = """
SELECT 'boxes' AS child_table, 'frame_id' AS child_column, CAST(frame_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS n_rows
FROM boxes WHERE frame_id IS NOT NULL AND frame_id NOT IN (SELECT id FROM frames WHERE id IS NOT NULL) GROUP BY frame_id
UNION ALL SELECT 'segment_pixels', 'frame_id', frame_id, count(*) FROM segment_pixels
WHERE frame_id IS NOT NULL AND frame_id NOT IN (SELECT id FROM frames WHERE id IS NOT NULL) GROUP BY frame_id
UNION ALL SELECT 'segment_features', 'frame_id', frame_id, count(*) FROM segment_features
WHERE frame_id IS NOT NULL AND frame_id NOT IN (SELECT id FROM frames WHERE id IS NOT NULL) GROUP BY frame_id
UNION ALL SELECT 'boxes', 'type_id', CAST(type_id AS BIGINT), count(*) FROM boxes
WHERE type_id IS NOT NULL AND type_id NOT IN (SELECT id FROM class_labels WHERE id IS NOT NULL) GROUP BY type_id
"""

VALIDATE_COLUMNS = """
SELECT 'frames' AS table_name, 'image' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE image IS NULL) AS BIGINT) AS n_violations FROM frames
UNION ALL SELECT 'namespaces', 'name', 'not_null', count(*) FILTER (WHERE name IS NULL) FROM namespaces
UNION ALL SELECT 'namespaces', 'name', 'max_length_32', count(*) FILTER (WHERE length(name) > 32) FROM namespaces
UNION ALL SELECT 'namespaces', 'labels', 'not_null', count(*) FILTER (WHERE labels IS NULL) FROM namespaces
UNION ALL SELECT 'namespaces', 'created_on', 'not_null', count(*) FILTER (WHERE created_on IS NULL) FROM namespaces
UNION ALL SELECT 'namespaces', 'summary', 'not_null', count(*) FILTER (WHERE summary IS NULL) FROM namespaces
UNION ALL SELECT 'boxes', 'cat_id', 'max_length_20', count(*) FILTER (WHERE length(cat_id) > 20) FROM boxes
UNION ALL SELECT 'class_labels', 'label_name', 'not_null', count(*) FILTER (WHERE label_name IS NULL) FROM class_labels
UNION ALL SELECT 'segment_pixels', 'frame_id', 'not_null', count(*) FILTER (WHERE frame_id IS NULL) FROM segment_pixels
UNION ALL SELECT 'segment_pixels', 'size_class', 'not_null', count(*) FILTER (WHERE size_class IS NULL) FROM segment_pixels
"""

CLUSTER_TABLES_FOR_LOOKUP = "SELECT * FROM boxes"

OVERLAPPING_BOX_PAIRS = """
WITH n AS (SELECT id, frame_id, type_id, least(bounds.x1, bounds.x2) AS l, least(bounds.y1, bounds.y2) AS t,
                  greatest(bounds.x1, bounds.x2) AS r, greatest(bounds.y1, bounds.y2) AS bt
           FROM boxes WHERE frame_id IS NOT NULL AND bounds IS NOT NULL),
p AS (SELECT a.id AS box_a, b.id AS box_b, a.frame_id, a.type_id AS ta, b.type_id AS tb,
             greatest(least(a.r, b.r) - greatest(a.l, b.l), 0) * greatest(least(a.bt, b.bt) - greatest(a.t, b.t), 0) AS inter,
             (a.r - a.l) * (a.bt - a.t) + (b.r - b.l) * (b.bt - b.t) AS sum_area
      FROM n a JOIN n b ON a.frame_id = b.frame_id AND a.id < b.id)
SELECT box_a, box_b, frame_id, CASE WHEN sum_area - inter > 0 THEN inter / (sum_area - inter) ELSE 0 END AS iou,
       coalesce(ta = tb, false) AS same_class
FROM p WHERE CASE WHEN sum_area - inter > 0 THEN inter / (sum_area - inter) ELSE 0 END >= 0.5
"""

NESTED_BOX_PAIRS = """
WITH n AS (SELECT * FROM boxes WHERE frame_id IS NOT NULL AND bounds.x1 < bounds.x2 AND bounds.y1 < bounds.y2)
SELECT o.id AS outer_id, i.id AS inner_id, o.frame_id, o.type_id AS outer_type_id, i.type_id AS inner_type_id
FROM n o JOIN n i ON o.frame_id = i.frame_id AND o.id <> i.id
WHERE o.bounds.x1 < i.bounds.x1 AND i.bounds.x2 < o.bounds.x2 AND o.bounds.y1 < i.bounds.y1 AND i.bounds.y2 < o.bounds.y2
"""

CLASS_BALANCE_BY_SPLIT = f"""
WITH f AS (SELECT f.id, f.partitions['fold'] AS label FROM frames f, namespaces n
           WHERE n.name = 'fold' AND {_ACTIVE} AND list_contains(n.labels, f.partitions['fold'])),
c AS (SELECT f.label, b.type_id, count(*) AS n_boxes FROM boxes b JOIN f ON f.id = b.frame_id
      WHERE b.type_id IS NOT NULL GROUP BY 1, 2)
SELECT label, type_id, CAST(n_boxes AS BIGINT) AS n_boxes, n_boxes / sum(n_boxes) OVER (PARTITION BY label) AS share FROM c
"""

SEGMENTS_OUTSIDE_CATALOG = """
SELECT DISTINCT segment_id, frame_id, size_class FROM segment_pixels
WHERE frame_id NOT IN (SELECT id FROM frames WHERE id IS NOT NULL)
"""

IMPORT_RECONCILIATION = f"""
WITH r AS (
  SELECT a.source_file, {_CHECKS} AS bad, a.image_id,
         coalesce((SELECT count(*) FROM frames f WHERE f.image = 'train_images/' || a.image_id), 0) AS n_frames
  FROM annotations a),
x AS (SELECT source_file, n_frames,
        coalesce(bad, CASE WHEN image_id IS NULL THEN 'no_image' WHEN n_frames = 0 THEN 'no_frame' END) AS reason
      FROM r)
SELECT source_file, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS n_usable,
       CAST(coalesce(sum(n_frames) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS n_boxes,
       CAST(count(*) FILTER (WHERE reason = 'bad_type_id') AS BIGINT) AS n_bad_type_id,
       CAST(count(*) FILTER (WHERE reason = 'bad_bounds') AS BIGINT) AS n_bad_bounds,
       CAST(count(*) FILTER (WHERE reason = 'bad_geometry') AS BIGINT) AS n_bad_geometry,
       CAST(count(*) FILTER (WHERE reason = 'no_image') AS BIGINT) AS n_no_image,
       CAST(count(*) FILTER (WHERE reason = 'no_frame') AS BIGINT) AS n_no_frame
FROM x GROUP BY source_file
"""


def _plain(x: str) -> str:
    """DuckDB text of the shortest plain decimal of double ``x``: its shortest digits with the exponent expanded."""
    # bind the text once: s is DuckDB's shortest round-trip form, such as -18.7194, 10.0 or 1e-05
    return f"""list_transform([CAST({x} AS VARCHAR)], lambda s:
        CASE WHEN NOT contains(s, 'e') THEN regexp_replace(s, '\\.0$', '')
        ELSE list_transform([{{'sign': CASE WHEN starts_with(s, '-') THEN '-' ELSE '' END,
                               'digits': rtrim(replace(replace(split_part(s, 'e', 1), '-', ''), '.', ''), '0'),
                               'point': length(split_part(replace(split_part(s, 'e', 1), '-', ''), '.', 1))
                                        + CAST(split_part(s, 'e', 2) AS INTEGER)}}], lambda t:
             t.sign || CASE WHEN t.point <= 0 THEN '0.' || repeat('0', -t.point) || t.digits
                            WHEN length(t.digits) <= t.point THEN t.digits || repeat('0', t.point - length(t.digits))
                            ELSE t.digits[1:t.point] || '.' || t.digits[t.point + 1:] END)[1]
        END)[1]"""


FOOTPRINTS_AS_WKT = f"""
SELECT id, CASE WHEN footprint IS NOT NULL THEN
  'POLYGON(' || array_to_string(list_transform(footprint.coordinates, lambda r:
      '(' || array_to_string(list_transform(r, lambda p: {_plain('p[1]')} || ' ' || {_plain('p[2]')}), ',') || ')'), ',') || ')'
  END AS footprint_wkt
FROM boxes
"""


def _polygon_wkt(coords: str) -> str:
    points = f"list_transform(r, lambda p: {_plain('p[1]')} || ' ' || {_plain('p[2]')})"
    return f"'POLYGON(' || array_to_string(list_transform({coords}, lambda r: '(' || array_to_string({points}, ',') || ')'), ',') || ')'"


IMPORT_GEOJSON_DOCS = f"""
WITH d AS (SELECT doc_id, TRY_CAST(body AS JSON) AS j FROM geojson_docs),
f AS (SELECT doc_id, CAST(i - 1 AS INTEGER) AS feature_pos, j -> ('$.features[' || (i - 1) || ']') AS ft
      FROM d, generate_series(1, CAST(coalesce(json_array_length(j, '$.features'), 0) AS BIGINT)) AS g(i)
      WHERE j IS NOT NULL),
p AS (SELECT doc_id, feature_pos, ft ->> '$.properties.image_id' AS image_id, ft ->> '$.properties.type_id' AS type_text,
             ft ->> '$.properties.cat_id' AS cat_id, ft ->> '$.properties.bounds_imcoords' AS bounds_text,
             ft -> '$.geometry' AS geom
      FROM f),
v AS (SELECT *, json_extract_string(geom, '$.type') AS gtype,
             CASE WHEN regexp_matches(trim(type_text), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(type_text) AS INTEGER) END AS type_id,
             TRY_CAST(geom -> '$.coordinates' AS DOUBLE[][][]) AS poly, TRY_CAST(geom -> '$.coordinates' AS DOUBLE[]) AS point
      FROM p)
SELECT v.doc_id, v.feature_pos, fr.id AS frame_id, v.type_id, v.cat_id,
       list_transform(string_split(v.bounds_text, ','), lambda x: CAST(trim(x) AS INTEGER)) AS bounds,
       CASE WHEN v.gtype = 'Polygon' THEN {_polygon_wkt('v.poly')}
            WHEN v.gtype = 'Point' THEN 'POINT(' || {_plain('v.point[1]')} || ' ' || {_plain('v.point[2]')} || ')' END AS footprint_wkt
FROM v JOIN frames fr ON fr.image = 'train_images/' || v.image_id
WHERE (v.type_text IS NULL OR v.type_id IS NOT NULL)
  AND (v.bounds_text IS NULL OR regexp_matches(v.bounds_text, '^ *[+-]?[0-9]+ *, *[+-]?[0-9]+ *, *[+-]?[0-9]+ *, *[+-]?[0-9]+ *$'))
  AND (v.geom IS NULL OR json_type(v.geom) = 'NULL' OR (v.gtype = 'Polygon' AND v.poly IS NOT NULL)
       OR (v.gtype = 'Point' AND len(v.point) >= 2))
"""


ATTACH_SEGMENT_FEATURES = """
WITH s AS (SELECT DISTINCT segment_id, frame_id, size_class FROM segment_pixels),
v AS (SELECT segment_id, arg_min_null(feature, (feature IS NULL, feature)) AS f
      FROM segment_features WHERE dcnn_name = 'convnet_a' GROUP BY segment_id)
SELECT s.segment_id, s.frame_id, s.size_class, CASE WHEN v.segment_id IS NOT NULL THEN 'convnet_a' END AS dcnn_name,
       v.f AS dcnn_feature
FROM s LEFT JOIN v ON v.segment_id = s.segment_id
"""

SEGMENT_SHAPE = f"""
WITH t AS (SELECT segment_id, frame_id, size_class, count(*)::HUGEINT AS n, sum(x::HUGEINT) AS sx, sum(y::HUGEINT) AS sy,
                  sum(x::HUGEINT * x) AS sxx, sum(y::HUGEINT * y) AS syy, sum(x::HUGEINT * y) AS sxy
           FROM ({_DISTINCT_PIXELS}) GROUP BY 1, 2, 3),
m AS (SELECT segment_id, frame_id, size_class, (n * sxx - sx * sx)::DOUBLE / (n * n)::DOUBLE AS a,
             (n * sxy - sx * sy)::DOUBLE / (n * n)::DOUBLE AS b, (n * syy - sy * sy)::DOUBLE / (n * n)::DOUBLE AS d FROM t),
e AS (SELECT *, (a + d) / 2 + sqrt((a - d) * (a - d) / 4 + b * b) AS l1,
             greatest((a + d) / 2 - sqrt((a - d) * (a - d) / 4 + b * b), 0) AS l2, atan2(2 * b, a - d) / 2 AS theta FROM m)
SELECT segment_id, a AS cov_11, b AS cov_12, d AS cov_22, l1 AS eigenvalue_1, l2 AS eigenvalue_2,
       cos(theta) AS eigenvector_1_x, sin(theta) AS eigenvector_1_y, -sin(theta) AS eigenvector_2_x, cos(theta) AS eigenvector_2_y,
       CASE WHEN l1 = 0 THEN 0.0 ELSE sqrt(greatest(1 - l2 / l1, 0)) END AS eccentricity
FROM e
"""


_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def footprint_boxes(rows: str, frames: str, keys: str) -> str:
    """Boxes in geometry form from the usable rows of ``rows``, one per frame of ``frames`` with the row's image."""
    return f"""
WITH v AS (SELECT *, TRY_CAST(geometry AS JSON) AS g,
                  CASE WHEN regexp_matches(trim(type_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(type_id) AS INTEGER) END AS class,
                  regexp_matches(bounds_imcoords, '^ *{_DECIMAL} *, *{_DECIMAL} *, *{_DECIMAL} *, *{_DECIMAL} *$') AS four,
                  list_transform(string_split(bounds_imcoords, ','), lambda x: TRY_CAST(trim(x) AS DOUBLE)) AS b
           FROM {rows}),
p AS (SELECT *, g ->> '$.type' AS gtype, TRY_CAST(g -> '$.coordinates' AS DOUBLE[][][]) AS rings FROM v)
SELECT {keys}, p.class AS type_id, cat_id,
       CASE WHEN four THEN {{'x1': b[1], 'y1': b[2], 'x2': b[3], 'y2': b[4]}} END AS bounds,
       CASE WHEN gtype = 'Polygon' THEN {{'type': gtype, 'coordinates': rings}} END AS footprint
FROM p JOIN {frames} f ON f.image = 'train_images/' || p.image_id
WHERE (p.type_id IS NULL OR p.class IS NOT NULL) AND (bounds_imcoords IS NULL OR four)
  AND (geometry IS NULL OR (gtype = 'Polygon' AND rings IS NOT NULL))
"""


REFRESH_CURRENT_BOXES = footprint_boxes(f"""
  (SELECT DISTINCT * FROM annotations
   QUALIFY feature_id IS NULL OR rank() OVER (
     PARTITION BY feature_id
     ORDER BY TRY_CAST(CASE WHEN ends_with(ingest_time, '+00') THEN replace(replace(ingest_time, '+00', ''), '/', '-') END AS TIMESTAMP) DESC NULLS LAST) = 1)
""", "frames", "feature_id, f.id AS frame_id")

RETIRE_MISSING_IMAGES = f"""
SELECT id, image, class_label, ptr,
  CASE WHEN partitions IS NOT NULL AND id IN (
              SELECT frame_id FROM ({_PARTS}) WHERE 'file:/data/imagery/' || image_part NOT IN (SELECT path FROM image_listing))
       THEN map_from_entries(list_filter(map_entries(partitions), lambda e: e.key <> 'active')) ELSE partitions END AS partitions
FROM frames
"""

CONVERT_NAMESPACE_TO_ENUM = """
WITH ns AS (SELECT labels FROM namespaces WHERE name = 'split' AND impl_version IS DISTINCT FROM 2),
f AS (SELECT frames.*, ns.labels IS NOT NULL AS convert,
             list_filter(list_distinct(ns.labels), lambda l: list_contains(map_keys(partitions), l)) AS carried
      FROM frames LEFT JOIN ns ON true)
SELECT id, image, class_label, ptr,
  CASE WHEN partitions IS NULL OR NOT convert THEN partitions
       ELSE map_from_entries(list_concat(
              list_filter(map_entries(partitions), lambda e: e.key <> 'split'),
              CASE WHEN len(carried) = 1 THEN [{'key': 'split', 'value': carried[1]}] ELSE [] END)) END AS partitions
FROM f
"""

CLUSTER_TAGS_FOR_LOOKUP = """
SELECT e.key AS tag_key, e.value AS tag_value, id AS frame_id, image
FROM (SELECT id, image, unnest(map_entries(partitions)) AS e FROM frames)
"""

GEOLOCATE_SEGMENTS = """
WITH b AS (SELECT frame_id, bounds AS b, flatten(footprint.coordinates) AS p FROM boxes
           WHERE frame_id IS NOT NULL AND bounds.x1 IS NOT NULL AND bounds.y1 IS NOT NULL AND bounds.x2 IS NOT NULL
             AND bounds.y2 IS NOT NULL AND len(flatten(footprint.coordinates)) > 0),
e AS (SELECT frame_id, b, list_transform(p, lambda q: q[1]) AS lon, list_transform(p, lambda q: q[2]) AS lat FROM b),
c AS (SELECT frame_id, least(b.x1, b.x2) AS x, list_min(lon) AS lon, least(b.y1, b.y2) AS y, list_max(lat) AS lat FROM e
      UNION ALL SELECT frame_id, greatest(b.x1, b.x2), list_max(lon), greatest(b.y1, b.y2), list_min(lat) FROM e),
f AS (SELECT frame_id, count(*) // 2 AS n, avg(x) AS mx, avg(lon) AS mlon, avg(y) AS my, avg(lat) AS mlat,
             CASE WHEN min(x) < max(x) THEN regr_slope(lon, x) END AS sx, CASE WHEN min(y) < max(y) THEN regr_slope(lat, y) END AS sy
      FROM c GROUP BY frame_id)
SELECT s.id, s.frame_id, CAST(coalesce(n, 0) AS BIGINT) AS n_boxes,
       mlon + sx * (centroid_abs_x - mx) AS lon, mlat + sy * (centroid_abs_y - my) AS lat
FROM segment_inference s LEFT JOIN f ON f.frame_id = s.frame_id
"""

SUSPECT_SEGMENT_LABELS = """
WITH s AS (SELECT id, frame_id, centroid_abs_x AS x, centroid_abs_y AS y, CAST(dcnn_feature AS DOUBLE[]) AS v FROM segment_inference
           WHERE dcnn_name = 'convnet_c' AND len(dcnn_feature) = 32
             AND len(list_filter(dcnn_feature, lambda e: e IS NOT NULL AND isfinite(e))) = 32),
l AS (SELECT s.id, s.frame_id, s.v, b.type_id AS class FROM s JOIN boxes b ON b.frame_id = s.frame_id
        AND bounds.x1 < x AND x < bounds.x2 AND bounds.y1 < y AND y < bounds.y2
      QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY (bounds.x2 - bounds.x1) * (bounds.y2 - bounds.y1), b.id) = 1),
k AS (SELECT * FROM l WHERE class IS NOT NULL),
m AS (SELECT class, list(m ORDER BY i) AS centre
      FROM (SELECT class, i, avg(v[i]) AS m FROM k, generate_series(1, 32) AS g(i) GROUP BY class, i) GROUP BY class),
d AS (SELECT k.id, k.frame_id, k.class, m.class AS other, list_distance(k.v, m.centre) AS d FROM k, m),
n AS (SELECT id, frame_id, class, arg_min(other, (d, other)) AS nearest_class, min(d) AS nearest_distance,
             min(d) FILTER (WHERE other = class) AS own_distance FROM d GROUP BY id, frame_id, class)
SELECT id, frame_id, class AS class_label, nearest_class, own_distance, nearest_distance FROM n WHERE nearest_distance < own_distance
"""
