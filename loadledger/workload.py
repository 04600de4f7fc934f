"""Load test configuration: source data, file format and destination."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from loadledger.schemas import TableDefinition
from loadledger.sources.files import check_format

# The load operation for each supported (source, target) pair.
ROUTES = {("files", "warehouse"): "merge", ("files", "files"): "copy"}

# Test data is stored in <test folder><format>/baseline/.
DATA_FOLDER = "baseline"


@dataclass(frozen=True)
class LoadTest:
    """A load test's input files (``folder``), their schema (``schema_code``) and the load route."""

    name: str
    folder: str
    file_format: str
    schema_code: str
    key_count: int = 1
    max_length: int = 64
    source: str = "files"
    target: str = "warehouse"

    def __post_init__(self) -> None:
        check_format(self.file_format)
        if (self.source, self.target) not in ROUTES:
            raise ValueError(
                f"cannot load from {self.source!r} to {self.target!r}; supported are {list(ROUTES)}"
            )
        if not self.name or "/" in self.name:
            raise ValueError(f"{self.name!r} cannot name a table or a folder")

    @classmethod
    def from_properties(cls, properties: Mapping[str, str], root: str) -> Self:
        """Build a load test from workflow run properties, resolving its data folder under ``root``."""
        if ".." in properties["TestOutdir"].split("/"):
            raise ValueError(
                f"TestOutdir {properties['TestOutdir']!r} leads out of {root}"
            )
        return cls(
            name=properties["TestName"],
            folder=f"{root}/{properties['TestOutdir']}{properties['TestFormat']}/{DATA_FOLDER}/",
            file_format=properties["TestFormat"],
            schema_code=properties["TestSchema"],
            key_count=int(properties["TestPrimaryKeys"]),
            max_length=int(properties["TestMaxStrLen"]),
            source=properties["TestSource"],
            target=properties["TestTarget"],
        )

    @property
    def definition(self) -> TableDefinition:
        """The table definition (columns, key and limits) derived from the schema code."""
        return TableDefinition.from_code(
            self.schema_code, self.key_count, self.max_length
        )

    @property
    def route(self) -> str:
        """The load operation: ``merge`` into a history table or ``copy`` to files."""
        return ROUTES[self.source, self.target]

    @property
    def destination(self) -> str:
        """The name of the history table or output folder."""
        return self.name + destination_suffix(self.route, self.file_format)


def destination_suffix(route: str, file_format: str) -> str:
    """Return the suffix appended to a test's name to form its table or output folder name."""
    return (
        f"_{file_format.upper()}_PYTHON"
        if route == "merge"
        else f"_{file_format}_Python/"
    )
