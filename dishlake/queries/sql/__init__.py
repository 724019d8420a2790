"""Reference DuckDB SQL for the built-in jobs, used to document and test their expected output."""

from __future__ import annotations

from importlib.resources import files


def statement(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def list_statement_names() -> list[str]:
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )
