"""All-to-all message routing between numbered groups.

With ``n`` groups there are ``n * n`` messages. Payloads shrink as ``n`` grows, until per-row overhead
dominates the shuffle. Beyond that point, messages are bundled and routed through ``n`` relays,
so that every sender, relay and receiver handles about ``sqrt(n)`` rows.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class DirectRoute:
    """Sends each message as a single row with schema ``row_type``."""

    row_type: str

    def packed(self, messages: pa.Table) -> pa.Table:
        """Encode messages as the output rows of a sending task."""
        return messages

    def delivered(self, df: DataFrame) -> DataFrame:
        """Return the senders' rows, ready to be grouped by receiver."""
        return df

    def unpacked(self, rows: pa.Table) -> pa.Table:
        """Decode the messages from a receiver's rows."""
        return rows


@dataclass(frozen=True)
class RelayedRoute:
    """Like :class:`DirectRoute`, but via a square grid of relays, with rows chosen by sender and columns by receiver."""

    schema: pa.Schema
    sender: str
    receiver: str
    side: int
    n_tasks: int

    row_type = "relay int, bundle binary"

    def packed(self, messages: pa.Table) -> pa.Table:
        grid_rows, grid_cols = (
            messages[name].to_numpy() % self.side
            for name in (self.sender, self.receiver)
        )
        return _bundle_by_address(messages, "relay", grid_rows * self.side + grid_cols)

    def delivered(self, df: DataFrame) -> DataFrame:
        def rebundle_by_receiver(bundles: pa.Table) -> pa.Table:
            messages = self.unpacked(bundles)
            return _bundle_by_address(
                messages, self.receiver, messages[self.receiver].to_numpy()
            )

        by_relay = df.repartitionById(self.n_tasks, "relay").groupBy("relay")
        return by_relay.applyInArrow(
            rebundle_by_receiver, f"{self.receiver} int, bundle binary"
        )

    def unpacked(self, rows: pa.Table) -> pa.Table:
        bundles = [
            pa.ipc.open_stream(bundle).read_all()
            for bundle in rows["bundle"].to_pylist()
        ]
        return pa.concat_tables(bundles or [self.schema.empty_table()]).combine_chunks()


def _serialize_messages(messages: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, messages.schema, options=options) as writer:
        writer.write_table(messages)
    return sink.getvalue().to_pybytes()


def _bundle_by_address(
    messages: pa.Table, address_col: str, addresses: np.ndarray
) -> pa.Table:
    """Serialize messages into one (``address_col``, bundle) row per distinct address."""
    order = np.argsort(addresses, kind="stable")
    distinct_addresses, starts = np.unique(addresses[order], return_index=True)
    messages = messages.take(order)
    bundles = [
        _serialize_messages(messages[start:end])
        for start, end in pairwise([*starts.tolist(), len(order)])
    ]
    return pa.table(
        {
            address_col: pa.array(distinct_addresses, pa.int32()),
            "bundle": pa.array(bundles, pa.binary()),
        }
    )


def choose_route(
    columns: str,
    sender: str,
    receiver: str,
    n_groups: int,
    n_tasks: int,
    max_direct: int,
) -> DirectRoute | RelayedRoute:
    """Choose a route for messages with DDL schema ``columns``. Sender and receiver ids must be below ``n_groups``."""
    if n_groups <= max_direct:
        return DirectRoute(columns)
    schema = to_arrow_schema(StructType.fromDDL(columns))
    return RelayedRoute(schema, sender, receiver, math.isqrt(n_groups - 1) + 1, n_tasks)
