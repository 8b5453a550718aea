"""Risk model data structures, stored as a table with one row per ensemble member.

Splits reference raw feature names and category values, so a stored model can score any table
with the feature columns and there is no encoder to keep in sync.
"""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, struct, to_json, when

from riskframe.runtime import collect_at_most, create_small_df

MEMBER_SCHEMA = """
    member_id bigint,
    base_margin double,
    trees array<array<struct<
        feature string, threshold double, categories array<string>,
        left_node int, right_node int, leaf_value double, cover bigint>>>,
    knots array<struct<raw_score double, calibrated double>>,
    encoding map<string, array<string>>
"""

# A model is sent to every scoring task, so its size is checked before it is loaded.
MAX_MEMBERS = 20
MAX_MEMBER_BYTES = 128 << 20


class Node(NamedTuple):
    """A split node, or a leaf if ``feature`` is None. Children are indices into the node list.

    Categorical values in ``categories`` and numeric values below ``threshold`` go left. All other
    values, including nulls, go right. ``cover`` counts the training rows that reached the node.
    """

    cover: int
    leaf_value: float | None = None
    feature: str | None = None
    threshold: float | None = None
    categories: Sequence[str] | None = None
    left_node: int | None = None
    right_node: int | None = None


class Knot(NamedTuple):
    """A point on a calibration curve."""

    raw_score: float
    calibrated: float


Tree = Sequence[Node]


class Member(NamedTuple):
    """Boosted trees whose leaf values sum to log-odds. Uncalibrated if ``knots`` is empty."""

    base_margin: float
    trees: Sequence[Tree]
    knots: Sequence[Knot] = ()


@dataclass(frozen=True)
class RiskModel:
    """An ensemble that averages member scores. ``encoding`` lists categories encoded in training."""

    members: Sequence[Member]
    encoding: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def from_table(cls, df: DataFrame) -> "RiskModel":
        """Load a stored model, with members ordered by id."""
        member_json = to_json(struct("*"))
        json_df = df.select(
            "member_id",
            when(octet_length(member_json) <= MAX_MEMBER_BYTES, member_json),
        )
        rows = collect_at_most(
            json_df.orderBy("member_id"), MAX_MEMBERS, "model members"
        )
        if not rows:
            raise LookupError("There is no saved model: the model table has no members")
        if any(payload is None for _, payload in rows):
            raise ValueError(f"A model member is larger than {MAX_MEMBER_BYTES} bytes")
        records = [json.loads(payload) for _, payload in rows]
        return cls(
            [_parse_member(record) for record in records],
            records[0].get("encoding", {}),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame that :meth:`from_table` reads back losslessly."""
        return create_small_df(spark, self._records(), MEMBER_SCHEMA).coalesce(1)

    @cached_property
    def fingerprint(self) -> str:
        """A content hash that identifies the model in the champion registry.

        Floats are rounded first, because their last digits depend on the order of summation.
        """
        payload = json.dumps(self._records())
        rounded = json.loads(
            payload, parse_float=lambda text: round(float(text), 8) + 0.0
        )
        return hashlib.sha256(json.dumps(rounded, sort_keys=True).encode()).hexdigest()[
            :32
        ]

    def _records(self) -> list[dict[str, Any]]:
        return [
            {
                "member_id": member_id,
                "base_margin": member.base_margin,
                "trees": [[node._asdict() for node in tree] for tree in member.trees],
                "knots": [knot._asdict() for knot in member.knots],
                "encoding": dict(self.encoding),
            }
            for member_id, member in enumerate(self.members, start=1)
        ]


def get_split_features(members: Sequence[Member]) -> list[str]:
    """Return the sorted names of the features used in any split."""
    nodes = (node for member in members for tree in member.trees for node in tree)
    return sorted({node.feature for node in nodes} - {None})


def _parse_member(record: Mapping[str, Any]) -> Member:
    def parse_node(fields: dict[str, Any]) -> Node:
        # Infinite thresholds are serialised as strings in JSON.
        threshold = float(fields["threshold"]) if "threshold" in fields else None
        return Node(**{**fields, "threshold": threshold})

    trees = [[parse_node(fields) for fields in tree] for tree in record["trees"]]
    return Member(
        record["base_margin"], trees, [Knot(**knot) for knot in record.get("knots", [])]
    )
