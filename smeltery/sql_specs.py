"""DuckDB SQL queries that specify each job's expected result, independently of its Spark code.

Each query is stored next to the code it describes, in ``<name>.sql``. It references source tables by
name, and declares dependencies on other queries in its first line, e.g. ``-- uses: silver_dates``.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
USES_DIRECTIVE = "-- uses:"


def spec_files(*extra_dirs: Path) -> dict[str, Path]:
    """Map each spec name to its SQL file, searching the package and any extra directories."""
    return {
        path.stem: path
        for directory in (PACKAGE_DIR, *extra_dirs)
        for path in directory.rglob("*.sql")
    }


def sql_spec(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained query for the named spec, with all its dependencies inlined as CTEs."""
    files = spec_files(*extra_dirs)
    queries: dict[str, str] = {}

    def add_with_dependencies(spec_name: str) -> None:
        sql = files[spec_name].read_text(encoding="utf-8")
        if sql.startswith(USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(USES_DIRECTIVE).split(",")
            ):
                add_with_dependencies(dependency.strip())
        queries.setdefault(spec_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
