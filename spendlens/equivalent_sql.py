"""DuckDB statements of what the queries return, for checking them on a second engine.

Each package keeps its statements in `sql/<name>.sql`. They read the delivery tables by name and
use one another as subqueries by writing `${name}`.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_equivalent_sql(name: str) -> bool:
    """Whether the query's result is stated in SQL; that of an estimate or a model is not."""
    return name in _SQL_FILES


def load_equivalent_sql(name: str) -> str:
    """The statement called `name`, with every statement that it uses written out in place."""
    statement = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    used = {
        other: f"(\n{load_equivalent_sql(other)})"
        for other in statement.get_identifiers()
    }
    return statement.substitute(used)
