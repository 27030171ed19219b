import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_same_rows, frame, trip
from velolake.plans.custom import publish_queries
from velolake.tables import STAGING, Table

STATION_DEPARTURES_SQL = (
    "SELECT start_station_id AS station_id, count(*) AS trips FROM stg_trips GROUP BY 1"
)


@pytest.fixture(autouse=True)
def staged_trips(spark, warehouse):
    with warehouse.draft() as draft:
        draft.append(
            STAGING,
            frame(
                spark, STAGING, [trip(origin=station_id) for station_id in (1, 1, 2)]
            ),
        )


def test_publish_supports_dependent_queries_and_schema_changes(warehouse):
    publish_queries(
        warehouse,
        {
            "starts": STATION_DEPARTURES_SQL,
            "busy": "SELECT * FROM starts WHERE trips > 1",
        },
    )
    busy_table = Table("busy", {"station_id": "bigint", "trips": "bigint"})
    assert_same_rows(warehouse.read(busy_table), [(1, 2)])

    publish_queries(warehouse, {"busy": "SELECT station_id FROM busy"})
    assert_same_rows(warehouse.read(Table("busy", {"station_id": "bigint"})), [(1,)])


@pytest.mark.parametrize(
    ("name", "query", "error"),
    [
        ("busy", "SELECT no_such_column FROM starts", AnalysisException),
        ("busy", "SELECT count(*) FROM starts", ValueError),
        ("stg_trips", STATION_DEPARTURES_SQL, ValueError),
        ("../outside", STATION_DEPARTURES_SQL, ValueError),
    ],
)
def test_invalid_query_aborts_entire_publish(warehouse, name, query, error):
    with pytest.raises(error):
        publish_queries(warehouse, {"starts": STATION_DEPARTURES_SQL, name: query})
    assert list(warehouse.latest().tables) == [STAGING.name]
