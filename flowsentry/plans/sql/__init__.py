"""Plain DuckDB statements of what the queries return, which the tests compare them with.

Each file is named for its query and written the direct way, without regard to scale. It reads the
input tables as views, and may use the common table expressions in ``_common.sql``.
"""

from importlib.resources import files


def with_ctes(statement: str) -> str:
    """Make a statement that uses the common table expressions complete."""
    common = files(__name__).joinpath("_common.sql").read_text(encoding="utf-8")
    return f"{common}SELECT * FROM (\n{statement})"


def build_statements() -> dict[str, str]:
    """The complete statement for each query that has one."""
    return {
        path.name.removesuffix(".sql"): with_ctes(path.read_text(encoding="utf-8"))
        for path in sorted(files(__name__).iterdir(), key=str)
        if path.name.endswith(".sql") and not path.name.startswith("_")
    }
