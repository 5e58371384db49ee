"""Building blocks for the DuckDB SQL that states the jobs' results (typed JSON fields, decoding)."""

from __future__ import annotations

_NUM = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def text(col: str = "value") -> str:
    """Bytes as text, null when not valid UTF-8."""
    return f"try(decode({col}))"


def obj(txt: str) -> str:
    """The text when it is a JSON object, else null."""
    return f"(CASE WHEN json_valid({txt}) AND json_type({txt}) = 'OBJECT' THEN {txt} END)"


def s(js: str, path: str) -> str:
    return f"(CASE WHEN json_type({js}, '{path}') = 'VARCHAR' THEN json_extract_string({js}, '{path}') END)"


def d(js: str, path: str) -> str:
    return f"(CASE WHEN json_type({js}, '{path}') IN {_NUM} THEN CAST(json_extract({js}, '{path}') AS DOUBLE) END)"


def i(js: str, path: str) -> str:
    return (f"(CASE WHEN json_type({js}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({js}, '{path}') AS BIGINT) END)")


def is_obj(js: str, path: str) -> str:
    return f"coalesce(json_type({js}, '{path}') = 'OBJECT', false)"


def is_str(js: str, path: str) -> str:
    return f"coalesce(json_type({js}, '{path}') = 'VARCHAR', false)"


def is_num(js: str, path: str) -> str:
    return f"coalesce(json_type({js}, '{path}') IN {_NUM}, false)"


def is_int(js: str, path: str) -> str:
    return f"coalesce(json_type({js}, '{path}') IN ('BIGINT', 'UBIGINT'), false)"


def present(js: str, path: str) -> str:
    return f"coalesce(json_type({js}, '{path}') <> 'NULL', false)"


CURRENT_COMMITS = """
cur AS (SELECT group_id, topic, "partition", committed FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed DESC) AS rn
  FROM group_commits) WHERE rn = 1)
"""


def records(topic: str, cols: str = "key, value, \"timestamp\"") -> str:
    """Distinct records of a topic with decoded text and JSON object columns ``txt`` and ``js``."""
    return f"""
r0 AS (SELECT DISTINCT topic, "partition", "offset", {cols} FROM log_records WHERE topic = '{topic}'),
r1 AS (SELECT *, {text('value')} AS txt FROM r0),
r AS (SELECT *, {obj('txt')} AS js FROM r1)
"""


def first_in_log_order(keys: str, src: str, latest: bool = False, order_extra: str = "") -> str:
    """Rows of ``src`` ranked within ``keys`` by log order (``_lo`` = 1 is the first or last)."""
    direction = "DESC" if latest else "ASC"
    return f"""
SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY
   CASE WHEN _single THEN NULL ELSE "timestamp" END {direction},
   CASE WHEN _single THEN NULL ELSE "partition" END {direction},
   "offset" {direction} {order_extra}) AS _lo
FROM (SELECT *, min("partition") OVER (PARTITION BY {keys}) = max("partition") OVER (PARTITION BY {keys}) AS _single
      FROM {src})
"""
