"""Jobs whose result is open by design, checked against the laws their result must satisfy.

Exact answers come from brute force in numpy or from DuckDB over the same tables.
"""

from __future__ import annotations

import numpy as np
import pytest

from framebox.plans import jobs
from tests.compare import run_duckdb
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, folder):
    ROOT = data_dir(folder)
    got = {r[0]: r[1] for r in jobs.approx_distinct_cat_ids(spark, ROOT).collect()}
    _, exact = run_duckdb(ROOT, "SELECT type_id, count(DISTINCT cat_id) FROM boxes WHERE type_id IS NOT NULL GROUP BY 1")
    assert set(got) == {t for t, _ in exact}
    for t, n in exact:
        assert abs(got[t] - n) <= max(1, 0.05 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_images_within_five_percent(spark, folder):
    ROOT = data_dir(folder)
    got = {r[0]: r[1] for r in jobs.approx_daily_distinct_images(spark, ROOT).collect()}
    _, exact = run_duckdb(
        ROOT,
        "SELECT CAST(strptime(replace(ingest_time, '+00', ''), '%Y/%m/%d %H:%M:%S.%g') AS DATE) d, count(DISTINCT image_id) "
        "FROM annotations WHERE ingest_time IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {d for d, _ in exact}
    for d, n in exact:
        assert abs(got[d] - n) <= max(1, 0.05 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_area_quantiles_hold_a_rank_within_one_percent(spark, folder):
    ROOT = data_dir(folder)
    got = {r["type_id"]: r for r in jobs.box_area_quantiles_by_class(spark, ROOT).collect()}
    _, rows = run_duckdb(
        ROOT,
        "SELECT type_id, list_sort(list(abs(bounds.x2 - bounds.x1) * abs(bounds.y2 - bounds.y1))) FROM boxes "
        "WHERE type_id IS NOT NULL AND bounds IS NOT NULL GROUP BY 1",
    )
    for t, areas in rows:
        n = len(areas)
        assert got[t]["n_boxes"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[t][col]
            ranks = [i + 1 for i, a in enumerate(areas) if a == v]
            assert ranks, (t, col, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_sample_sizes_and_stability(spark, folder):
    ROOT = data_dir(folder)
    sample = jobs.stratified_box_sample(spark, ROOT)
    counts = {r[0]: r[1] for r in sample.groupBy("type_id").count().collect()}
    _, exact = run_duckdb(ROOT, "SELECT type_id, count(*) FROM boxes WHERE type_id IN (SELECT id FROM class_labels) GROUP BY 1")
    assert counts == {t: min(100, n) for t, n in exact}
    assert sample.select("id").distinct().count() == sample.count()
    again = jobs.stratified_box_sample(spark, ROOT)
    assert sorted(r[0] for r in again.select("id").collect()) == sorted(r[0] for r in sample.select("id").collect())


def _vectors(ROOT):
    _, rows = run_duckdb(
        ROOT,
        "SELECT segment_id, min(feature) FROM segment_features WHERE dcnn_name = 'convnet_a' AND feature IS NOT NULL "
        "AND len(feature) = 32 GROUP BY 1 ORDER BY 1",
    )
    ids = np.array([r[0] for r in rows])
    mat = np.array([r[1] for r in rows], dtype=np.float64)
    return ids, mat


@pytest.mark.parametrize("folder", FOLDERS)
def test_kmeans_is_a_fixed_point(spark, folder):
    ROOT = data_dir(folder)
    got = {r["segment_id"]: (r["cluster"], r["distance"]) for r in jobs.feature_kmeans(spark, ROOT).collect()}
    ids, mat = _vectors(ROOT)
    assert set(got) == set(ids.tolist())
    labels = np.array([got[i][0] for i in ids])
    assert sorted(set(labels.tolist())) == list(range(8))
    centres = np.stack([mat[labels == c].mean(axis=0) for c in range(8)])
    d = np.sqrt(((mat[:, None, :] - centres[None, :, :]) ** 2).sum(-1))
    own = d[np.arange(len(ids)), labels]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-9)
    assert np.allclose(own, [got[i][1] for i in ids], rtol=1e-6, atol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_pca_matches_numpy(spark, folder):
    ROOT = data_dir(folder)
    rows = jobs.feature_pca(spark, ROOT).orderBy("component").collect()
    _, mat = _vectors(ROOT)
    cov = np.cov(mat.T, bias=True)
    values, vecs = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:3]
    for r, idx in zip(rows, order):
        assert r["explained_variance"] == pytest.approx(values[idx], rel=1e-6, abs=1e-9 * values.max())
        v = vecs[:, idx] * np.sign(vecs[np.argmax(np.abs(vecs[:, idx])), idx])
        assert np.allclose(r["loadings"], v, atol=1e-6)


def _brute_knn(ids, mat, k):
    d = np.sqrt(((mat[:, None, :] - mat[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    out = {}
    for i, sid in enumerate(ids):
        order = np.lexsort((ids, d[i]))[:k]
        out[sid] = [(int(ids[j]), float(d[i, j])) for j in order]
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_exact_neighbors_match_brute_force(spark, folder):
    ROOT = data_dir(folder)
    got = {}
    for r in jobs.segment_feature_neighbors(spark, ROOT).collect():
        got.setdefault(r["segment_id"], []).append((r["rank"], r["neighbor_id"], r["distance"]))
    ids, mat = _vectors(ROOT)
    want = _brute_knn(ids, mat, 5)
    assert set(got) == set(want)
    for sid, rows in got.items():
        rows.sort()
        assert [n for _, n, _ in rows] == [n for n, _ in want[sid]]
        assert np.allclose([d for _, _, d in rows], [d for _, d in want[sid]], rtol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_neighbors_recall(spark, folder):
    ROOT = data_dir(folder)
    got = {}
    for r in jobs.approx_feature_neighbors(spark, ROOT).collect():
        got.setdefault(r["segment_id"], set()).add(r["neighbor_id"])
    ids, mat = _vectors(ROOT)
    want = _brute_knn(ids, mat, 5)
    recall = np.mean([len(got.get(s, set()) & {n for n, _ in want[s]}) / len(want[s]) for s in want])
    assert recall >= 0.9


@pytest.mark.parametrize("folder", FOLDERS)
def test_classifier_labels_every_vector(spark, folder):
    ROOT = data_dir(folder)
    out = jobs.segment_classifier(spark, ROOT)
    ids, _ = _vectors(ROOT)
    assert out.count() == len(ids) == out.select("segment_id").distinct().count()
    assert out.where("predicted_label IS NULL").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_build_catalog_numbers_densely(spark, folder):
    ROOT = data_dir(folder)
    rows = jobs.build_catalog(spark, ROOT).collect()
    _, files = run_duckdb(
        ROOT,
        "SELECT substr(path, 20) FROM image_listing WHERE starts_with(path, 'file:/data/imagery/') "
        "AND regexp_matches(substr(path, 20), '^(train_images|val_images)/[^/]+$') AND ends_with(path, '.tif') "
        "AND NOT starts_with(split_part(substr(path, 20), '/', 2), '.')",
    )
    assert sorted(r["image"] for r in rows) == sorted(f for (f,) in files)
    by_ptr = sorted(rows, key=lambda r: r["ptr"])
    assert [r["ptr"] for r in by_ptr] == list(range(len(rows)))
    assert all(r["id"] == r["ptr"] + 1 and r["partitions"] == {"active": "1"} for r in rows)
    folders = [r["image"].split("/")[0] for r in by_ptr]
    assert folders == sorted(folders, key=lambda f: f != "train_images")


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_new_images_continues_numbering(spark, folder):
    ROOT = data_dir(folder)
    rows = jobs.catalog_new_images(spark, ROOT).collect()
    _, mx = run_duckdb(ROOT, "SELECT max(id), max(ptr) FROM frames")
    max_id, max_ptr = mx[0]
    assert sorted(r["ptr"] for r in rows) == list(range(max_ptr + 1, max_ptr + 1 + len(rows)))
    assert all(r["id"] > max_id for r in rows) and len({r["id"] for r in rows}) == len(rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_import_boxes_ids_distinct_and_rows_match(spark, folder):
    ROOT = data_dir(folder)
    df = jobs.import_boxes(spark, ROOT)
    assert df.select("id").distinct().count() == df.count()
    _, n = run_duckdb(
        ROOT,
        "SELECT count(*) FROM annotations a JOIN frames f ON f.image = 'train_images/' || a.image_id "
        "WHERE (type_id IS NULL OR regexp_matches(trim(type_id), '^[+-]?[0-9]+$')) "
        "AND (bounds_imcoords IS NULL OR regexp_matches(bounds_imcoords, '^ *[+-]?[0-9]+ *, *[+-]?[0-9]+ *, *[+-]?[0-9]+ *, *[+-]?[0-9]+ *$')) "
        "AND (geometry IS NULL OR json_extract_string(TRY_CAST(geometry AS JSON), '$.type') IN ('Point', 'Polygon'))",
    )
    assert df.count() == n[0][0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_versions_take_the_latest_time(spark, folder):
    ROOT = data_dir(folder)
    got = {r["feature_id"]: r["ingest_time"] for r in jobs.latest_feature_versions(spark, ROOT).collect()}
    _, rows = run_duckdb(ROOT, "SELECT feature_id, max(ingest_time) FROM annotations WHERE feature_id IS NOT NULL GROUP BY 1")
    assert got == dict(rows)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("same_class", [False, True])
def test_overlap_groups_match_union_find(spark, folder, same_class):
    ROOT = data_dir(folder)
    job = jobs.overlap_groups_by_class if same_class else jobs.overlap_groups
    got = {r["box_id"]: (r["group_id"], r["group_size"]) for r in job(spark, ROOT).collect()}
    _, rows = run_duckdb(
        ROOT,
        "SELECT id, frame_id, type_id, least(bounds.x1, bounds.x2), least(bounds.y1, bounds.y2), greatest(bounds.x1, bounds.x2), "
        "greatest(bounds.y1, bounds.y2) FROM boxes",
    )
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_frame = {}
    for r in rows:
        if r[1] is not None and r[3] is not None:
            by_frame.setdefault(r[1], []).append(r)
    for boxes in by_frame.values():
        for i, a in enumerate(boxes):
            for b in boxes[i + 1 :]:
                linked = min(a[5], b[5]) - max(a[3], b[3]) > 0 and min(a[6], b[6]) - max(a[4], b[4]) > 0
                if same_class:
                    linked = linked and a[2] is not None and a[2] == b[2]
                if linked:
                    ra, rb = find(a[0]), find(b[0])
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconciliation_adds_up(spark, folder):
    root = data_dir(folder)
    rows = jobs.import_reconciliation(spark, root).collect()
    for r in rows:
        rejected = r["n_bad_type_id"] + r["n_bad_bounds"] + r["n_bad_geometry"] + r["n_no_image"] + r["n_no_frame"]
        assert r["n_rows"] == r["n_usable"] + rejected
    assert sum(r["n_boxes"] for r in rows) == jobs.import_boxes(spark, root).count()
    assert sum(r["n_rows"] - r["n_usable"] for r in rows) == jobs.quarantine_bad_annotations(spark, root).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_classifier_evaluation_counts_held_out_segments(spark, folder):
    rows = jobs.segment_classifier_evaluation(spark, data_dir(folder)).collect()
    overall = [r for r in rows if r["class_label"] is None]
    per_class = [r for r in rows if r["class_label"] is not None]
    assert len(overall) == 1
    assert overall[0]["n_test"] == sum(r["n_test"] for r in per_class)
    assert overall[0]["n_correct"] == sum(r["n_correct"] for r in per_class)
    assert all(0 <= r["recall"] <= 1 for r in per_class)


def test_segment_labels_are_worked_out_once(spark, monkeypatch):
    from framebox import session

    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    labels = jobs._segment_labels(spark, data_dir("sf0.01"))
    plan = labels._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "FileScan" not in plan
    assert "hashpartitioning(segment_id" in plan and ", 6), REPARTITION_BY_NUM" in plan
