"""Reference implementations of the queries in plain DuckDB SQL, used by tests to verify results.

Each file in ``sql/`` defines one result and may reference other files' results by name. The SQL
uses decimals, pairwise joins and windows directly, sharing no optimizations with the Spark plans.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Load each definition as a statement over the input tables, with its dependencies as CTEs."""
    files = [
        path for sql_dir in (SQL_FOLDER, *extra_dirs) for path in sql_dir.glob("*.sql")
    ]
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8") for path in sorted(files)
    }
    dependencies = {
        name: sorted(
            set(re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)) & sql_by_name.keys()
        )
        for name, sql in sql_by_name.items()
    }

    def build_statement(name: str) -> str:
        graph, stack = {}, [name]
        while stack:
            current = stack.pop()
            graph[current] = dependencies[current]
            stack += dependencies[current]
        cte_names = TopologicalSorter(graph).static_order()
        ctes = [f"{cte_name} AS (\n{sql_by_name[cte_name]})" for cte_name in cte_names]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
