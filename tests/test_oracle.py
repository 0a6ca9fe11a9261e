"""Queries against DuckDB reference SQL taking a different route (brute force)."""

import pytest

from kasztel.plans import conflation, extraction, layers, places
from kasztel.streaming import captures as streaming
from oracle import assert_same

CASES = [
    ("registry_layer_scan", layers.registry_layer_scan, layers.REGISTRY_LAYER_SCAN_SQL),
    ("geometry_dedup", layers.geometry_dedup, layers.GEOMETRY_DEDUP_SQL),
    ("layer_preview", layers.layer_preview, layers.LAYER_PREVIEW_SQL),
    ("catalogue_pairs", conflation.catalogue_pairs, conflation.CATALOGUE_PAIRS_SQL),
    ("unmatched_records", conflation.unmatched_records, conflation.UNMATCHED_RECORDS_SQL),
    ("ambiguous_matches", conflation.ambiguous_matches, conflation.AMBIGUOUS_MATCHES_SQL),
    ("poi_source_counts", places.poi_source_counts, places.POI_SOURCE_COUNTS_SQL),
    ("snapshot_diff", layers.snapshot_diff, layers.SNAPSHOT_DIFF_SQL),
    ("within_catalogue_near_duplicates", conflation.within_catalogue_near_duplicates,
     conflation.WITHIN_CATALOGUE_NEAR_DUPLICATES_SQL),
    ("manor_castle_neighbours", conflation.manor_castle_neighbours, conflation.MANOR_CASTLE_NEIGHBOURS_SQL),
    ("province_rating_summary", conflation.province_rating_summary, conflation.PROVINCE_RATING_SUMMARY_SQL),
    ("axis_order_comparison", conflation.axis_order_comparison, conflation.AXIS_ORDER_COMPARISON_SQL),
    ("category_census", places.category_census, places.CATEGORY_CENSUS_SQL),
    ("category_search", places.category_search, places.CATEGORY_SEARCH_SQL),
    ("poi_extract", places.poi_extract, places.POI_EXTRACT_SQL),
    ("places_in_box", places.places_in_box, places.PLACES_IN_BOX_SQL),
    ("places_by_country", places.places_by_country, places.PLACES_BY_COUNTRY_SQL),
    ("poi_density_grid", places.poi_density_grid, places.POI_DENSITY_GRID_SQL),
    ("top_dense_cells", places.top_dense_cells, places.TOP_DENSE_CELLS_SQL),
    ("geometry_hot_spots", places.geometry_hot_spots, places.GEOMETRY_HOT_SPOTS_SQL),
    ("bbox_point_mismatch", places.bbox_point_mismatch, places.BBOX_POINT_MISMATCH_SQL),
    ("boundary_polygons", places.boundary_polygons, places.BOUNDARY_POLYGONS_SQL),
    ("boundary_extent", places.boundary_extent, places.BOUNDARY_EXTENT_SQL),
    ("registry_nearest_poi", conflation.registry_nearest_poi, conflation.REGISTRY_NEAREST_POI_SQL),
    ("conflate_catalogues", conflation.conflate_catalogues, conflation.CONFLATE_CATALOGUES_SQL),
    ("enrich_catalogue", conflation.enrich_catalogue, conflation.ENRICH_CATALOGUE_SQL),
    ("castle_status_by_province", conflation.castle_status_by_province, conflation.CASTLE_STATUS_BY_PROVINCE_SQL),
    ("poi_reuse", conflation.poi_reuse, conflation.POI_REUSE_SQL),
    ("rejection_reasons", conflation.rejection_reasons, conflation.REJECTION_REASONS_SQL),
    ("uncatalogued_heritage_pois", conflation.uncatalogued_heritage_pois,
     conflation.UNCATALOGUED_HERITAGE_POIS_SQL),
    ("latest_page_capture", extraction.latest_page_capture, extraction.LATEST_PAGE_CAPTURE_SQL),
    ("capture_hourly_counts", streaming.capture_hourly_counts, streaming.CAPTURE_HOURLY_COUNTS_SQL),
    ("castles_outside_country", conflation.castles_outside_country, conflation.CASTLES_OUTSIDE_COUNTRY_SQL),
    ("layer_stream_upsert", streaming.layer_stream_upsert, streaming.LAYER_STREAM_UPSERT_SQL),
    ("match_clusters", conflation.match_clusters, conflation.MATCH_CLUSTERS_SQL),
    ("heritage_site_clusters", conflation.heritage_site_clusters, conflation.HERITAGE_SITE_CLUSTERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_reference_sql(spark, sf001, name, job, sql):
    n = assert_same(job(spark, sf001), sf001, sql)
    # Near duplicates are rare; the table at this scale has none.
    assert n > 0 or name == "within_catalogue_near_duplicates"


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_reference_sql_odd(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_failed_capture_alerts_sql(spark, data_root):
    import os
    d = os.path.join(data_root, "sf0.1")
    n = assert_same(streaming.failed_capture_alerts(spark, d), d, streaming.FAILED_CAPTURE_ALERTS_SQL)
    assert n > 0
