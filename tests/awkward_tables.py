"""Small edge-case tables with boundary values, nulls and duplicates. The malformed text is synthetic test data."""

import json
from datetime import timedelta

from tests.builders import (
    make_establishment,
    make_company,
    days_ago,
    make_headline,
    make_hit,
    make_label,
    make_page,
    make_gkg_record,
    make_reply,
    version,
)

_LONG_TITLE = (
    "Hospital "
    + " ".join(f"palavra{i}" for i in range(90))
    + " Alfa Beta compra por R$ 9 bi"
)
_ONE_MICROSECOND = timedelta(microseconds=1)

_TITLES = [
    None,
    "\t\u00a0",
    "!!!",
    "\u00a0SAÚDE: alta!\u2003\n",
    "Saúde alta",
    "Saude alta no hospital",
    "sau\u0301de animal e agro",
    "Saúde animal: Alfa compra Alfa Beta por R$ 1,5 MILHÕES",
    "😀hospital\ncapta R$ 2 milhas da Gama",
    "𝐀hospital, hospital_x e hospitais",
    "C++ e 5g no e-commerce da indústria 450",
    "Receita de bolo do hospital dá receita R$5.000,00mil",
    'Falência e IPO da Delta S.A. no "plano de saúde" \\ R$ 3M.',
    _LONG_TITLE,
    _LONG_TITLE + " hoje",
]
_EDGE_CASE_SEENDATES = [
    None,
    "",
    "sem data",
    "20260231T103000Z",
    "20260710",
    "20260710T240000Z",
    "99999999T000000Z",
]

RAW_ARTICLES = [
    *[make_headline(seq, title, days_ago(3)) for seq, title in enumerate(_TITLES * 2)],
    *[
        make_headline(40 + seq, f"Hospital {seq}", days_ago(9), seendate=seendate)
        for seq, seendate in enumerate(_EDGE_CASE_SEENDATES)
    ],
    *[
        make_headline(100 + age, "Alfa capta no hospital", days_ago(age))
        for age in (0, 1, 14, 15, 30, 31, 120, 121, 180)
    ],
    make_headline(300, "Hospital antigo", days_ago(180) - _ONE_MICROSECOND),
    make_headline(
        301, "Hospital novo", days_ago(0) - _ONE_MICROSECOND, domain=None, url=None
    ),
    *[
        make_headline(
            310 + seq, "Escola e hospital", days_ago(2), sourcecountry=country
        )
        for seq, country in enumerate(["PT", "br", None])
    ],
    *[
        make_headline(
            400 + seq,
            "Giro do agro: Delta pede falência",
            days_ago(60) + timedelta(hours=hours),
            domain=domain,
        )
        for seq, (hours, domain) in enumerate(
            [
                (0, "WWW.A.test"),
                (47, "b.test"),
                (48, ""),
                (96, "b.test"),
                (168, "a.test"),
                (168, "b.test"),
            ]
        )
    ]
    * 2,
]

ARTICLE_PAGES = [
    make_page(
        1,
        [
            make_hit(title, days_ago(3), url=f"u{pos}")
            for pos, title in enumerate(_TITLES)
        ],
    ),
    make_page(
        2,
        [
            make_hit(f"Hospital {seendate}", days_ago(3), seendate=seendate)
            for seendate in _EDGE_CASE_SEENDATES
        ],
        "2026-04-30T23:59",
    ),
    make_page(
        3,
        [
            1,
            None,
            "texto",
            [],
            {},
            make_hit(7, days_ago(3)),
            make_hit("Só título", days_ago(40), domain=None, url=["u"]),
        ],
    ),
    make_page(
        4,
        [make_hit("saúde ALTA", days_ago(3) + timedelta(hours=1))],
        "2026-05-01T00:00",
    ),
    make_page(5, [make_hit("Perdido", days_ago(3))], status=500),
    make_page(6, None, status=None),
    make_page(7, None),
    make_page(
        8, json.dumps({"articles": [make_hit("Cortado", days_ago(3))] * 2})[:-20]
    ),
    make_page(
        9,
        json.dumps({"articles": [make_hit("Com sobra", days_ago(3))]})
        + " e mais texto",
    ),
    make_page(10, json.dumps([make_hit("Em lista", days_ago(3))])),
    make_page(11, "\u00a0\n{} ", slice_start=days_ago(180)),
    make_page(12, '{"articles": "nenhum"}', slice_start=days_ago(181)),
    make_page(13, [make_hit("Cheia", days_ago(100))] * 250, sector_id="agro"),
    make_page(14, [make_hit("Fora da lista", days_ago(5))], sector_id="varejo"),
]

_DEAL = _TITLES[7]
_DISTRESS = _TITLES[12]
_RAISE = _TITLES[8]

LABEL_REPLIES = [
    make_reply(
        1,
        [_DEAL, _DISTRESS],
        [make_label("IPO"), make_label("Tese", relevante=False)],
        "2026-07-20T06:00",
    ),
    make_reply(
        2,
        [_DEAL, _DEAL],
        [
            make_label("IPO"),
            make_label("M&A", (" Alfa ", "ALFA", "Alfa Beta", " "), "R$ 1,5 mi"),
            make_label(),
        ],
    ),
    make_reply(
        3,
        [_DISTRESS],
        "```json\n"
        + json.dumps([make_label("Distress", ("Delta",), "US$ 1.500")])
        + "\n```",
    ),
    make_reply(
        4,
        [_RAISE, None],
        [make_label("Captação", ("Alfa Betta Ltda", 3, None), "dez"), make_label()],
        "2026-07-21T06:00",
    ),
    make_reply(5, ["Só título"], "```\n[]\n```", "2026-07-21T06:00:01"),
    make_reply(
        6,
        list("abcdefg"),
        [{}, *[{"relevante": value} for value in (None, 0.0, "false", [])], 5],
    ),
    make_reply(7, ["h"], [{"tipo": "m&a", "empresas": "Alfa", "valor": 5}]),
    make_reply(8, ["i"], json.dumps([make_label("IPO")]) + " Espero ter ajudado."),
    make_reply(9, ["j"], json.dumps({"labels": [make_label("IPO")]})),
    make_reply(10, ["k"], None),
    make_reply(11, [], []),
    make_reply(
        12,
        ["l", "m"],
        [
            make_label("M&A", ("alfa beta", "Gâma", "Ômega")),
            make_label("M&A", ("x", "y")),
        ],
    ),
]

GKG = [
    *[
        make_gkg_record(
            "u7",
            "2026-07-17",
            "Delta,5;Alfa, S.A.,12;ALFA;Rede Saúde,1",
            "TOPIC_HEALTH,3;;,9",
        )
    ]
    * 2,
    make_gkg_record("u7", "2026-03-01"),
    make_gkg_record(
        "v",
        "2026-01-21",
        " delta ,7;alfa,1234567890;alfa;Rede Saude",
        "FARMING,1",
        v2_persons="Ana,1;ana,0",
    ),
    make_gkg_record("w", "2026-01-20", "alfa;gama", "HEALTH"),
    make_gkg_record("x", "2026-07-20", "alfa;gama", "health,2"),
    make_gkg_record("y", "2026-07-21", "um;dois", "health"),
    make_gkg_record(
        "z", "2026-07-01", "um;dois;gama", "water", source_common_name="A.EXAMPLE"
    ),
    *[make_gkg_record(url, "2026-05-05", "um;dois", "health") for url in (None, "")],
]

_EARLIER_SNAPSHOTS = ["2026-02-14", "2026-04-11", "2026-06-13"]

ESTABLISHMENTS = [
    *[
        make_establishment(1, snapshot=day, nome_fantasia="Hospital Alfa")
        for day in (*_EARLIER_SNAPSHOTS, "2026-07-11", "2026-07-11")
    ],
    *[
        make_establishment(2, snapshot=day)
        for day in (_EARLIER_SNAPSHOTS[0], _EARLIER_SNAPSHOTS[2])
    ],
    *[
        make_establishment(3, snapshot=day, status=status)
        for day, status in zip(
            (*_EARLIER_SNAPSHOTS, "2026-07-11"), ("2", None, "3", "2")
        )
    ],
    *[
        make_establishment(4, snapshot=day, code=code)
        for day, code in (("2026-06-13", "111301"), ("2026-07-11", "0111301"))
    ],
    *[
        make_establishment(5, snapshot=day, code=code)
        for day, code in (("2026-06-13", "8610101"), ("2026-07-11", "0111301"))
    ],
    *[make_establishment(6, "00000004", day) for day in _EARLIER_SNAPSHOTS],
    *[make_establishment(6, "00000004", status="8", since="2026-07-01")] * 2,
    make_establishment(
        7, "00000004", status="8", opened="2025-07-20", since="2026-02-20"
    ),
    make_establishment(8, "00000002", status="02", opened="2025-07-19"),
    make_establishment(
        9, "00000002", code="8630-5/01", opened="2026-12-01", sigla_uf=None
    ),
    make_establishment(
        10,
        "00000003",
        code=None,
        opened=None,
        cnae_fiscal_secundaria=" 111301,,8610101 ,8610102",
        sigla_uf="RJ",
    ),
    make_establishment(11, "00000009", status="8", since=None),
    make_establishment(12, "00000009", nome_fantasia="****"),
    make_establishment(13, snapshot=_EARLIER_SNAPSHOTS[0]),
    make_establishment(13),
]

COMPANIES = [
    make_company("00000001", "01", "0", "2026-03-14"),
    make_company("00000001", " Micro Empresa\t", " 1.5E3 "),
    make_company("00000001", None, None),
    make_company("00000002", "3", "10", "2026-03-14"),
    make_company("00000002", "demais", "1000,50"),
    *[
        make_company("00000003", "9", capital)
        for capital in ("NaN", "Infinity", "10d", "1e999", "-5", "")
    ],
]

COMPANY_NAMES = [
    ("00000001", "Alfa"),
    ("00000001", " ALFA "),
    ("00000002", "alfa-beta"),
    ("00000002", "Gama"),
    ("00000003", "gama"),
    ("00000004", "Delta"),
    ("00000004", "Delta S.A."),
    ("00000005", None),
    ("00000005", "---"),
]

_VALID_ENTRY = {
    "id": "saude",
    "nome": "Saúde",
    "news": {
        "count": 3,
        "momentum": 1,
        "trend": "up",
        "serie": [["jan", 1]] * 6,
        "eventos": {"IPO": 1},
    },
    "feed": [],
    "estrutura": {
        "fonte": "antiga",
        "ativas": 2,
        "porte": {"ME": 1, "EPP": 0, "DEMAIS": 0},
        "cnae": [["a", "b", 2]],
    },
    "fonteSetorial": {"a/b": [[], {}, None, True, 10000000]},
    "teses": ["ação 😀"],
}
_INVALID_ENTRY = {
    "id": "tech",
    "nome": 5,
    "news": {"count": "3", "eventos": {"x": 1}},
    "feed": [[1]],
    "estrutura": {"a": 1},
}

REPORT_VERSIONS = [
    version(1, [_VALID_ENTRY]),
    version(
        2,
        json.dumps({"setores": [_VALID_ENTRY]}, sort_keys=True, indent=2).replace(
            "10000000", "1e7"
        ),
    ),
    version(3, json.dumps({"setores": [_VALID_ENTRY]})[:-1]),
    version(4, [_VALID_ENTRY, {"id": 7}]),
    version(5, []),
    version(6, [_VALID_ENTRY, _INVALID_ENTRY]),
    version(
        7,
        [
            {"id": "varejo"},
            _VALID_ENTRY | {"teses": None, "extra": 1},
            _INVALID_ENTRY,
            {"id": "varejo", "teses": {}},
        ],
    ),
]

EDGE_CASE_TABLES = {
    "raw_articles": RAW_ARTICLES,
    "article_pages": ARTICLE_PAGES,
    "label_replies": LABEL_REPLIES,
    "gkg": GKG,
    "establishments": ESTABLISHMENTS,
    "companies": COMPANIES,
    "company_names": COMPANY_NAMES,
    "report_versions": REPORT_VERSIONS,
}
