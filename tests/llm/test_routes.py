import numpy as np
import pyarrow as pa

from playtally.llm.routes import choose_route

COLUMNS = "origin int, goal int, value long"


def make_messages(origin: int, n_groups: int) -> pa.Table:
    destinations = np.arange(n_groups, dtype=np.int32)
    return pa.table(
        {
            "origin": np.full_like(destinations, origin),
            "goal": destinations,
            "value": 1000 * origin + np.int64(destinations),
        }
    )


def test_relay_route_batches_messages_and_delivers_each_exactly_once(spark):
    route = choose_route(
        COLUMNS, "origin", "goal", n_groups=49, n_tasks=4, max_direct=10
    )
    sent = pa.concat_tables(
        route.packed(make_messages(origin, 49)) for origin in range(49)
    )
    delivered = route.delivered(spark.createDataFrame(sent)).toArrow()
    assert len(sent) == len(delivered) == 49 * 7

    for destination in range(49):
        received = route.unpacked(
            delivered.filter(delivered["goal"].to_numpy() == destination)
        )
        assert sorted(received["value"].to_pylist()) == [
            1000 * origin + destination for origin in range(49)
        ]


def test_empty_message_table_round_trips(spark):
    route = choose_route(
        COLUMNS, "origin", "goal", n_groups=49, n_tasks=4, max_direct=10
    )
    received = route.unpacked(route.packed(make_messages(3, 0)))
    assert (received.column_names, len(received)) == (["origin", "goal", "value"], 0)
