"""Table-bound reports and jobs: each public function takes ``(spark, tables_dir)``.

Some reports have a reference query in SQL beside their code (``<name>.sql``), written
for DuckDB over the same tables; tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources

_DOMAINS = ("payments", "runs", "metrics", "listing")


def reference_sql(name: str) -> str | None:
    """The reference SQL ``<name>.sql`` of a report, if it has one."""
    for domain in _DOMAINS:
        f = resources.files(f"haulcheck.plans.{domain}").joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text(encoding="utf-8")
    return None


def reference_sql_names() -> list[str]:
    out = []
    for domain in _DOMAINS:
        for f in resources.files(f"haulcheck.plans.{domain}").iterdir():
            if f.name.endswith(".sql"):
                out.append(f.name[:-4])
    return sorted(out)
