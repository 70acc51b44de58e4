"""Tables that grow with their feed must not be broadcast for a join."""

from hashlib import sha256

from opslake.plans import dashboards
from opslake.sources import files
from opslake.sources.landing import ODATA_PAGES
from tests.helpers import (
    assert_rows,
    get_executed_plan,
    write_feed,
    make_page,
    settings,
)


def test_records_parsed_from_large_pages_are_not_broadcast(spark, folder):
    role_ids = [sha256(str(i).encode()).hexdigest() for i in range(3_000)]
    roles = [
        {"roleid": role_id, "name": "Reader", "_businessunitid_value": "unit"}
        for role_id in role_ids
    ]
    assignments = [
        {"systemuserid": "ann", "roleid": role_id} for role_id in role_ids[7:]
    ]
    pages = [
        make_page(1, {"value": roles}, entity="roles"),
        make_page(2, {"value": assignments}, entity="systemuserroles"),
    ]
    write_feed(folder, ODATA_PAGES, pages)
    broadcast_threshold = files.size_in_bytes(spark, folder) // 10
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold)}
    ):
        measures_df = dashboards.kpis_by_dimension(spark, folder, by=["business_unit"])
        assert "Broadcast" not in get_executed_plan(measures_df)
    expected = [("orphan_role_count", 7.0), ("over_privileged_users", 1.0)]
    assert_rows(measures_df, "measure measure_value", expected)
