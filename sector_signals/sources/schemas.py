"""Declared input table schemas. Avoiding schema inference prevents string codes from being parsed as numbers."""

SCHEMAS = {
    "article_pages": (
        "page_id bigint, sector_id string, slice_start timestamp, fetched_at timestamp, status int, body string"
    ),
    "label_replies": "batch_id bigint, sector_id string, called_at timestamp, titles array<string>, reply string",
    "raw_articles": (
        "seq bigint, seen_ts timestamp, seendate string, title string, domain string, url string, "
        "sourcecountry string"
    ),
    "gkg": (
        "partition_date date, source_common_name string, document_identifier string, "
        "v2_themes string, v2_persons string, v2_organizations string"
    ),
    "establishments": (
        "establishment_id bigint, cnpj_basico string, data date, cnae_fiscal_principal string, "
        "situacao_cadastral string, data_inicio_atividade date, data_situacao_cadastral date, "
        "cnae_fiscal_secundaria string, nome_fantasia string, sigla_uf string"
    ),
    "companies": "cnpj_basico string, data date, porte string, capital_social string, razao_social string",
    "company_names": "cnpj_basico string, name string",
    "sectors": (
        "sector_id string, sector_order bigint, nome string, cor string, terms array<string>, country string, "
        "gkg_sources array<string>, theme_term string, org_term string"
    ),
    "prefix_rules": "sector_id string, rule_order bigint, prefix string, label string, code string",
    "event_rules": "rule_order bigint, term string, tipo string, relevante boolean",
    "report_versions": "version_id bigint, committed_at timestamp, job string, body string",
}

# Registry columns that a release may omit; the published report does not depend on them.
OPTIONAL_COLUMNS = frozenset(
    {"cnae_fiscal_secundaria", "nome_fantasia", "sigla_uf", "razao_social"}
)
