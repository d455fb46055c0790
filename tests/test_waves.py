"""Waves, external locations and retirement of sources against plain Python over the same rows."""

from collections import Counter, defaultdict

import pytest

from tablemigrate.plans import waves
from tablemigrate.sources import tables as T
from tests import brute
from tests.builders import frame, objects

OBJECTS = "SELECT DISTINCT ON (object_id) * FROM catalog_objects"
LATEST = """SELECT DISTINCT l.* FROM file_listings l
JOIN (SELECT object_id, max(listed_at) AS listed_at FROM file_listings GROUP BY 1) USING (object_id, listed_at)"""


def name_of(o):
    return f"{o['catalog_name']}.{o['schema_name']}.{o['object_name']}"


def touching(a, b):
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def read_sources(d):
    """Source objects by id, what each view reads, and the trimmed locations of all objects."""
    everything = brute.rows(OBJECTS, d)
    legacy = {o["object_id"]: o for o in everything if o["catalog_name"] == "legacy"}
    by_name = defaultdict(list)
    for key, o in legacy.items():
        by_name[name_of(o).lower()].append(key)
    reads = {
        key: {x for name in brute.references(o["view_text"] or "", o["schema_name"]) for x in by_name[name]}
        for key, o in legacy.items()
        if o["object_type"] == "VIEW"
    }
    places = {o["object_id"]: o["location"].removesuffix("/") for o in everything if o["location"] is not None}
    return everything, legacy, by_name, reads, places


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_groups_equal_a_search_through_all_links(spark, data_root, sub):
    d = f"{data_root}/{sub}"
    _, legacy, _, reads, places = read_sources(d)
    links = defaultdict(set)
    for view, others in reads.items():
        for other in others:
            links[view].add(other)
            links[other].add(view)
    for a in legacy:
        links[a] |= {b for b in legacy if a in places and b in places and touching(places[a], places[b])}
    sizes = Counter()
    for f in brute.rows(LATEST, d):
        sizes[f["object_id"]] += f["file_size"]
    group = {}
    for start in sorted(legacy):
        todo = [start] if start not in group else []
        while todo:
            if (key := todo.pop()) not in group:
                group[key] = start
                todo += links[key]
    members = defaultdict(list)
    for key, label in group.items():
        members[label].append(key)
    found = {r.object_id: tuple(r)[1:] for r in waves.migration_groups_job(spark, d).collect()}
    assert found == {
        key: (
            name_of(o),
            group[key],
            len(members[group[key]]),
            sum(legacy[m]["object_type"] == "VIEW" for m in members[group[key]]),
            sum(sizes[m] for m in members[group[key]]),
        )
        for key, o in legacy.items()
    }


def test_cycles_and_popular_locations_make_one_group_each(spark):
    view = lambda k, text: dict(object_id=k, object_name=f"v{k}", object_type="VIEW", location=None, view_text=text)
    crawl = [view(1, "SELECT * FROM v2"), view(2, "SELECT * FROM V3"), view(3, "SELECT * FROM v1 JOIN missing"), view(4, "SELECT 'FROM v1'")]
    crawl += [dict(object_id=k, object_name=f"t{k}", location="s3a://b/shared" + "/" * (k % 2)) for k in range(10, 400)]
    crawl += [dict(object_id=500, object_name="inner", location="s3a://b/shared/deep/er"), dict(object_id=501, object_name="other", location="s3a://b/shared2")]
    crawl = objects(spark, crawl + crawl[:2])
    found = {r.object_id: (r.group_id, r.group_objects) for r in waves.migration_groups(crawl, frame(spark, T.FILE_LISTINGS, [])).collect()}
    assert found == {**dict.fromkeys((1, 2, 3), (1, 3)), 4: (4, 1), **dict.fromkeys([*range(10, 400), 500], (10, 391)), 501: (501, 1)}


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_external_locations_cover_all_and_never_overlap(spark, data_root, sub):
    d = f"{data_root}/{sub}"
    mounts = {m["mount_point"]: m["source"].removesuffix("/") + "/" for m in brute.rows("FROM mount_points", d)}
    own, urls = {}, set(mounts.values())
    for o in brute.rows(OBJECTS, d):
        location = o["location"]
        if o["catalog_name"] != "legacy" or o["object_type"] not in ("MANAGED", "EXTERNAL") or location is None:
            continue
        if location.startswith("root:"):
            best = max((m for m in mounts if location.startswith(f"root:{m}/")), key=len, default=None)
            if best:
                own[o["object_id"]] = mounts[best]
        elif "://" in location:
            scheme, _, rest = location.partition("://")
            own[o["object_id"]] = f"{scheme}://{rest.partition('/')[0]}/"
            urls.add(own[o["object_id"]])
    outer = {u: min((v for v in urls if u.startswith(v)), key=len) for u in urls}
    served, points = Counter(outer[u] for u in own.values()), defaultdict(list)
    for point, url in sorted(mounts.items()):
        points[outer[url]].append(point)
    found = {r.url: (r.mount_points, r.tables) for r in waves.external_location_plan_job(spark, d).collect()}
    assert found == {u: (points[u], served[u]) for u in outer.values()}


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_retirement_names_all_that_speaks_against_it(spark, data_root, sub):
    d = f"{data_root}/{sub}"
    everything, legacy, by_name, reads, places = read_sources(d)
    held, readers = {name_of(o).lower() for o in everything}, Counter(x for others in reads.values() for x in others)
    lines = defaultdict(list)
    for r in brute.rows("SELECT DISTINCT function_id, line_no, function_desc FROM function_lines", d):
        lines[r["function_id"]].append((r["line_no"], r["function_desc"]))
    for found in lines.values():
        record = brute.function_records(sorted(found))
        if record["body"]:
            names = brute.references(record["body"], record["name"].split(".")[-2])
            readers.update({x for name in names for x in by_name[name]})
    latest = {}
    for r in brute.rows("""SELECT DISTINCT ON (status_id) * FROM sync_status_log WHERE sync_status_code = 'SUCCESS'
            AND run_strategy IN ('clone', 'ctas', 'sync_table', 'sync_external')
            AND sync_command_status_code IS DISTINCT FROM 'DRY_RUN_SUCCESS'""", d):
        key = r["source_object_full_name"].lower()
        latest[key] = max(latest.get(key, r), r, key=lambda x: (x["started_at"], x["status_id"]))
    files = defaultdict(list)
    for f in brute.rows(LATEST, d):
        files[f["object_id"]].append(f["modified_at"])
    expected = {}
    for key, o in legacy.items():
        if o["object_type"] in ("MANAGED", "EXTERNAL"):
            last = latest.get(name_of(o).lower())
            there = last is not None and last["target_object_full_name"].lower() in held
            copied = last is not None and last["run_strategy"] in ("clone", "ctas")
            changed = sum(t > last["started_at"] for t in files[key]) if copied else 0
            shared = sum(x != key and touching(places[key], p) for x, p in places.items()) if key in places else 0
            drop = there and not changed and not readers[key] and (o["object_type"] == "EXTERNAL" or not shared)
            to, at = (last["target_object_full_name"], last["started_at"]) if last else (None, None)
            expected[key] = (name_of(o), to, at, there, changed, readers[key], shared, "DROP" if drop else "KEEP")
    found = {r.object_id: tuple(r)[1:] for r in waves.source_retirement_plan_job(spark, d).collect()}
    assert found == expected and {r[-1] for r in found.values()} == {"DROP", "KEEP"}


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_readiness_equals_a_walk_through_the_views(spark, data_root, sub):
    d = f"{data_root}/{sub}"
    _, legacy, _, reads, _ = read_sources(d)
    moved = {
        r["name"]
        for r in brute.rows(
            """SELECT lower(source_object_full_name) AS name FROM sync_status_log
            WHERE sync_status_code = 'SUCCESS' AND run_strategy IN ('clone', 'ctas', 'sync_table', 'sync_external')
            AND sync_command_status_code IS DISTINCT FROM 'DRY_RUN_SUCCESS'""",
            d,
        )
    }
    levels = {r.view_object_id: r.status for r in waves.view_dependency_levels(T.read_raw(spark, d, "catalog_objects")).collect()}
    expected = {}
    for view in reads:
        seen, todo = set(), [view]
        while todo:
            for key in reads.get(todo.pop(), ()):
                if key not in seen:
                    seen.add(key)
                    todo.append(key)
        tables = [legacy[k] for k in seen if k not in reads]
        waiting = sorted({name_of(o) for o in tables if name_of(o).lower() not in moved})
        status = "BROKEN" if levels[view] != "OK" else "WAITING" if waiting else "READY"
        expected[view] = (name_of(legacy[view]), len(tables), waiting, status)
    found = {r[0]: tuple(r)[1:] for r in waves.view_readiness_job(spark, d).collect()}
    assert found == expected and len(found) > 1
