"""Fixed schemas of the catalog's tables, as Spark DDL strings."""

from __future__ import annotations

# The 24 columns of the film metadata file, in file order.
FILM_COLUMNS: list[tuple[str, str]] = [
    ("adult", "boolean"),
    ("belongs_to_collection", "string"),
    ("budget", "float"),
    ("genres", "string"),
    ("homepage", "string"),
    ("id", "int"),
    ("imdb_id", "string"),
    ("original_language", "string"),
    ("original_title", "string"),
    ("overview", "string"),
    ("popularity", "float"),
    ("poster_path", "string"),
    ("production_companies", "string"),
    ("production_countries", "string"),
    ("release_date", "date"),
    ("revenue", "bigint"),
    ("runtime", "float"),
    ("spoken_languages", "string"),
    ("status", "string"),
    ("tagline", "string"),
    ("title", "string"),
    ("video", "boolean"),
    ("vote_average", "float"),
    ("vote_count", "int"),
]

FILM_NAMES: list[str] = [name for name, _ in FILM_COLUMNS]

FILM_DDL = ", ".join(f"{name} {kind}" for name, kind in FILM_COLUMNS)

FILM_TEXT_DDL = ", ".join(f"{name} string" for name, _ in FILM_COLUMNS)

# List-valued text columns of the film table, each a quoted JSON list of objects.
FILM_LIST_COLUMNS = ["genres", "production_companies", "production_countries", "spoken_languages"]

# One encyclopedia dump document; sublink is the repeated navigation element.
ARTICLE_XML_DDL = (
    "abstract string, "
    "links struct<sublink:array<struct<_linktype:string,anchor:string,link:string>>>, "
    "title string, url string"
)

ARTICLE_COLUMNS = ["title", "url", "abstract"]

REPORT_DDL = (
    "id int, title string, budget float, rating int, revenue bigint, ratio decimal(15,4), "
    "profit boolean, year int, url string, production_companies array<string>, "
    "genres array<string>, abstract string"
)

REPORT_COLUMNS = [
    "id", "title", "budget", "rating", "revenue", "ratio", "profit", "year", "url",
    "production_companies", "genres", "abstract",
]
