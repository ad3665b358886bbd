"""Direct access to Spark's file systems from within a task, for files that are too large to fit in a row."""

from urllib.parse import quote

# Maps each supported Hadoop URI scheme to its PyArrow equivalent.
_SCHEMES = {"s3a": "s3", "s3n": "s3"} | {
    name: name for name in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
}


def direct_uri(location: str) -> str:
    """Convert a fully qualified Hadoop path to a PyArrow URI. PyArrow uses the executor environment's credentials."""
    scheme, _, path = location.partition(":")
    if scheme not in _SCHEMES:
        raise ValueError(
            f"Tasks cannot open {location} themselves. They can reach: {', '.join(sorted(_SCHEMES))}."
        )
    return f"{_SCHEMES[scheme]}://{quote(path.removeprefix('//'), safe='/:@')}"
