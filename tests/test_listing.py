"""The stored run listing gives its pages without reading or sorting the rest."""

import os

from clipyard.plans import catalog, listing


def test_pages_of_a_stored_listing(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "BLOCK", 15)
    root, folder = os.path.join(data_dir, "sf0.001"), str(tmp_path / "listing")
    listing.write_listing(spark, root, folder)
    runs = [tuple(r) for r in catalog.run_listing(spark, root).orderBy("position").collect()]
    blocks = len([x for x in os.listdir(folder) if x.startswith("block=")])
    assert blocks == -(-len(runs) // 15) > 2
    for page in (1, 2, 3):
        assert [tuple(r) for r in listing.listing_page(spark, folder, page, 10).collect()] == runs[10 * page - 10:10 * page]
    assert listing.listing_page(spark, folder, 10**6, 10).count() == 0
    # Other blocks are not read, nor other parts of long files.
    plan = listing.listing_page(spark, folder, 2, 10)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(block" in plan and "PushedFilters: [IsNotNull(position), GreaterThanOrEqual(position,11)" in plan
    index = {r.page: r for r in listing.listing_index(listing.read_listing(spark, folder), 10).collect()}
    assert len(index) == -(-len(runs) // 10)
    for page, row in index.items():
        part = runs[10 * page - 10:10 * page]
        states = [sum(r[2] == x for r in part) for x in ("succeeded", "failed", "preflight_only")]
        assert tuple(row)[1:] == (part[0][0], part[-1][0], len(part), *states)
