"""Edge-case variants of the smallest sample tables. All data quality issues are synthetic."""

from pathlib import Path

from tests.support.tables import connect, sample_folder
from throng.queries.office import SCHEMAS

_TABLES = (*SCHEMAS, "orders", "customer", "nation", "region")


def _with_nulls(table: str, key: str, columns: str) -> str:
    null_exprs = ", ".join(
        f"if(hash({key}, '{name}') % 53 = 0, NULL, {name}) AS {name}"
        for name in columns.split()
    )
    return f"SELECT * REPLACE ({null_exprs}) FROM {table}"


_CENSUS = _with_nulls(
    "census",
    "record_id",
    "household_id area_id age capital_gain education sex income surveyed_at",
)

# Scattered nulls, duplicate config rows, and a hot key holding a third of the rows in each large table.
SKEWED = {
    "census": f"""{_CENSUS}
        UNION ALL SELECT c.* FROM ({_CENSUS} ORDER BY record_id LIMIT 1 OFFSET 2) c, range(1500)""",
    "census_changes": f"""
        SELECT * REPLACE (if(change_id % 3 = 0, (SELECT min(record_id) FROM census), record_id) AS record_id)
        FROM ({_with_nulls("census_changes", "change_id", "change_kind race income")})""",
    "public_register": f"""{_with_nulls("public_register", "entry_id", "area_id age sex")}
        UNION ALL BY NAME
        SELECT -1 - range AS entry_id, area_id, age, education, marital_status, occupation, native_country, sex
        FROM (FROM census ORDER BY record_id LIMIT 1 OFFSET 2), range(250)""",
    "areas": """FROM areas
        UNION ALL SELECT range, (SELECT min(area_id) FROM areas WHERE parent_id IS NULL), NULL FROM range(40)
        UNION ALL SELECT range, 100 + (range + 1) % 20, 'ring' FROM range(100, 120)""",
    "orders": f"""
        SELECT * REPLACE (if(o_orderkey % 3 = 0, 1, o_custkey) AS o_custkey,
                          if(o_orderkey % 97 = 0, 'NaN'::DOUBLE, o_totalprice) AS o_totalprice)
        FROM ({_with_nulls("orders", "o_orderkey", "o_custkey o_orderstatus o_totalprice")})""",
    "customer": _with_nulls("customer", "c_custkey", "c_nationkey c_mktsegment"),
    "cut_nodes": "FROM cut_nodes UNION ALL FROM cut_nodes WHERE attribute = 'education'",
}

EMPTY_TABLES = {
    name: f"FROM {name} LIMIT 0"
    for name in ("census", "census_lines", "census_changes", "areas", "orders")
}


def write_tables(folder: Path, replacements: dict[str, str]) -> str:
    """Copy the sample tables to `folder`, replacing each table in `replacements` with the result of its SQL query."""
    connection = connect(sample_folder("sf0.001"))
    for name in _TABLES:
        connection.execute(
            f"COPY ({replacements.get(name, f'FROM {name}')}) TO '{folder / name}.parquet'"
        )
    return str(folder)
