"""Builders for input rows with sensible defaults. All names, headlines and model replies in the tests are synthetic."""

import json
from dataclasses import asdict
from datetime import date, datetime, timedelta
from pathlib import Path

from sector_signals.clock import DEFAULT_CLOCK
from sector_signals.settings import EventRule, PrefixRule, Sector
from sector_signals.sources.schemas import SCHEMAS
from tests.support import parse_utc, write_input_file

OUTLETS = ("a.example",)
SECTORS = [
    Sector(
        "saude",
        1,
        "Saúde",
        "#111111",
        ("saúde", "hospital", "plano de saúde"),
        "BR",
        OUTLETS,
        "health",
        "saude",
    ),
    Sector(
        "agro",
        2,
        "Agro",
        "#222222",
        ("agro", "saúde animal", "sementes"),
        "BR",
        OUTLETS,
        "farm",
        None,
    ),
    Sector(
        "tech",
        3,
        "Tecnologia",
        "#333333",
        ("5G", "e-commerce", "indústria 4.0", "C++", "hospital"),
        "BR",
    ),
    Sector("escolas", 4, "Escolas", "#444444", ("escola",), "PT"),
]
PREFIX_RULES = [
    PrefixRule("saude", 1, "8610", "Internação", "86.10"),
    PrefixRule("saude", 2, "86", "Outros", "86.xx"),
    PrefixRule("saude", 3, "8630", "Consultórios", "86.30"),
    PrefixRule("agro", 1, "011", "Lavouras d'água", "01.1x"),
    PrefixRule("agro", 2, "8630", "Veterinária", "86.30"),
    PrefixRule("naval", 1, "3012", "Barcos", "30.12"),
]
EVENT_RULES = [
    EventRule(1, "receita de bolo", "Tese", False),
    EventRule(2, "falência", "Distress", True),
    EventRule(3, "IPO", "IPO", True),
    EventRule(4, "compra", "M&A", True),
    EventRule(5, "capta", "Captação", True),
    EventRule(6, "receita", "Resultado", True),
]


def days_ago(days: float) -> datetime:
    return DEFAULT_CLOCK.now - timedelta(days=days)


def make_hit(title: object, seen_time: datetime | str, **overrides: object) -> dict:
    seen_time = parse_utc(seen_time) if isinstance(seen_time, str) else seen_time
    return {
        "title": title,
        "seendate": f"{seen_time:%Y%m%dT%H%M%SZ}",
        "domain": "a.example",
        "url": "u",
    } | overrides


def make_headline(
    seq: int, title: str | None, seen_time: datetime | str, **overrides: object
) -> dict:
    seen_time = parse_utc(seen_time) if isinstance(seen_time, str) else seen_time
    return (
        make_hit(title, seen_time, seq=seq, seen_ts=seen_time, sourcecountry="BR")
        | overrides
    )


def make_page(
    page_id: int,
    body: list | str | None,
    fetch_time: str = "2026-07-20T06:00",
    **overrides: object,
) -> dict:
    text = json.dumps({"articles": body}) if isinstance(body, list) else body
    row = {
        "page_id": page_id,
        "sector_id": "saude",
        "slice_start": days_ago(12),
        "fetched_at": parse_utc(fetch_time),
    }
    return row | {"status": 200, "body": text} | overrides


def make_label(
    tipo: str = "Tese", empresas: tuple = (), valor: str = "", relevante: bool = True
) -> dict:
    return {
        "relevante": relevante,
        "tipo": tipo,
        "empresas": list(empresas),
        "valor": valor,
    }


def make_reply(
    batch_id: int,
    titles: list,
    answer: list | str | None,
    call_time: str = "2026-07-20T07:00",
    **overrides,
) -> dict:
    text = json.dumps(answer) if isinstance(answer, list) else answer
    row = {
        "batch_id": batch_id,
        "sector_id": "saude",
        "called_at": parse_utc(call_time),
    }
    return row | {"titles": titles, "reply": text} | overrides


def make_gkg_record(
    url: str | None,
    day: str,
    organizations: str | None = None,
    themes: str | None = None,
    **overrides,
) -> dict:
    row = {
        "partition_date": date.fromisoformat(day),
        "source_common_name": "a.example",
        "document_identifier": url,
    }
    return row | {"v2_organizations": organizations, "v2_themes": themes} | overrides


def make_establishment(
    establishment_id: int,
    company_id: str = "00000001",
    snapshot: str = "2026-07-11",
    code: str | None = "8610101",
    status: str | None = "2",
    opened: str | None = "2020-01-01",
    since: str | None = "2020-01-01",
    **overrides: object,
) -> dict:
    return {
        "establishment_id": establishment_id,
        "cnpj_basico": company_id,
        "data": date.fromisoformat(snapshot),
        "cnae_fiscal_principal": code,
        "situacao_cadastral": status,
        "data_inicio_atividade": opened and date.fromisoformat(opened),
        "data_situacao_cadastral": since and date.fromisoformat(since),
        "sigla_uf": "SP",
    } | overrides


def make_company(
    company_id: str,
    size: str | None = "1",
    capital: str | None = "100",
    snapshot: str = "2026-06-13",
) -> dict:
    return {
        "cnpj_basico": company_id,
        "data": date.fromisoformat(snapshot),
        "porte": size,
        "capital_social": capital,
    }


def version(version_id: int, entries: list | str, **document_overrides: object) -> dict:
    document = {
        "meta": {"baseCNPJ": "cadastro antigo"},
        "setores": entries,
    } | document_overrides
    body = entries if isinstance(entries, str) else json.dumps(document)
    return {
        "version_id": version_id,
        "committed_at": days_ago(7),
        "job": "manual",
        "body": body,
    }


def write_tables(folder: Path, **tables: list) -> Path:
    """Write all input tables. Omitted configuration tables use the defaults above; other omitted tables are empty."""
    default_config = {
        "sectors": SECTORS,
        "prefix_rules": PREFIX_RULES,
        "event_rules": EVENT_RULES,
    }
    for name in SCHEMAS:
        write_input_file(
            folder,
            name,
            tables.get(name, [asdict(row) for row in default_config.get(name, [])]),
        )
    return folder
