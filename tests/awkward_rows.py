"""Edge-case rows for every parsing and merge rule. The data is synthetic, and much of it is deliberately malformed.

IDs are negative so the rows can be appended to the sample tables without collisions.
"""

from tests.builders import (
    MAG_HEADER,
    PLASMA_HEADER,
    make_approach,
    asteroid,
    bounds,
    make_catalogue_page,
    entry,
    feeds,
    hours,
    make_lake_file,
    make_news_page,
    make_orbit,
    orbit_class,
    proton,
    record,
    response,
    make_snapshot,
    make_story,
    tag,
    make_weather_run,
)

_NEO_RECORDS = [
    {"record_id": -1, "fetched_at": hours(0)},
    {"record_id": -2, "fetched_at": hours(0), "name": ""},
    record(-3, "Twice"),
    record(-3, "Twice"),
    record(-4, "Twice", absolute_magnitude_h=" +1950e-2 "),
    record(-5, "Twice", 1, is_potentially_hazardous_asteroid=False),
    record(-6, "Twice", 2),
    record(-7, "Twice", -1, is_potentially_hazardous_asteroid=None),
    record(-8, "twice ", close_approach_data=[]),
    record(
        -9,
        "Null approach",
        close_approach_data=[None, make_approach("2025-Jan-01 00:00", None)],
    ),
    record(
        -10,
        "No such day",
        close_approach_data=[
            make_approach("2023-Feb-29 10:00"),
            make_approach("2024-Feb-29 24:00"),
        ],
    ),
    record(
        -11,
        "Spellings \U0001f680",
        close_approach_data=[
            make_approach("2021-jan-1 0:0", "n/a"),
            make_approach("2021-JAN-01 00:00", "7"),
            make_approach("2021-Jan-01 00:00", "5"),
            make_approach("2040-Jan-01 00:00", "NaN"),
            make_approach("2041-Jan-01 00:00", "3"),
        ],
    ),
    record(-12, "Too large", absolute_magnitude_h="1e15"),
    record(-13, "Java double", estimated_diameter={"meters": bounds("1d", "2")}),
    record(
        -14,
        "One bound",
        estimated_diameter={"kilometers": bounds(None, "0.12345678901234567")},
    ),
    record(-15, "Fractional arc", orbital_data=make_orbit(data_arc_in_days="1.5")),
    record(-16, "Long arc", orbital_data=make_orbit(data_arc_in_days="2147483648")),
    record(
        -17,
        "Exponent arc",
        orbital_data=make_orbit(data_arc_in_days="4.0e2", eccentricity="-0.0"),
    ),
    record(
        -18,
        "Junk period",
        orbital_data=make_orbit(orbital_period="", mean_motion="Infinity"),
    ),
    record(
        -19,
        "Leap second",
        orbital_data=make_orbit(orbit_determination_date="2024-12-16 06:00:60"),
    ),
    record(
        -20,
        "Parabola",
        orbital_data=make_orbit(
            eccentricity="1", orbit_class=orbit_class(None, None, None)
        ),
    ),
    record(
        -21,
        "Needle",
        orbital_data=make_orbit(
            eccentricity=".9999", orbit_class=orbit_class("X", None, None)
        ),
    ),
    record(
        -22,
        "Point",
        orbital_data=make_orbit(semi_major_axis="0", perihelion_distance=None),
    ),
    record(
        -23,
        "Size limit",
        estimated_diameter={"meters": bounds("100", "180")},
        is_sentry_object=None,
    ),
    record(
        -24,
        None,
        orbital_data=make_orbit(orbit_class=orbit_class("Renamed", "Other", "a > 1")),
        hour=5,
    ),
]

_NEWS_ITEMS = [
    {"entry_id": -1, "fetched_at": hours(0), "category": ""},
    {
        "entry_id": -2,
        "fetched_at": hours(0),
        "category": "",
        "published_at": "2021-01-01T00:00:00Z",
    },
    entry(
        -3,
        "",
        summary="",
        news_site="",
        category="",
        published_at="2021-01-01T00:00:59.999999Z",
    ),
    entry(-4),
    entry(-4),
    entry(-5, hour=1, url="https://example.org/2", image_url=None, news_site="site a "),
    entry(
        -6,
        hour=2,
        url="https://example.org/refused",
        published_at="2024-12-31T14:00:05+00:00",
    ),
    entry(-7, published_at="2024-12-31T14:00:05Z\n"),
    entry(-8, published_at="2023-02-29T14:00:05Z"),
    entry(-9, published_at="2024-12-31T14:00:05.1234567Z"),
    entry(-10, "ab", summary="c", published_at="2024-12-30T12:00:00Z"),
    entry(-11, "a", summary="bc", published_at="2025-01-01T11:59:59.9Z"),
    entry(
        -12,
        "Rules",
        summary="NOT very, very GOOD; wasn’t utterly bad. 'good' good's no...good2good <b>never</b> good",
    ),
    entry(
        -13, "Scripts \U0001f680", summary="宇宙 good NAÏVE naïve \U0001f680 " * 3000
    ),
]

_WEATHER_SNAPSHOTS = [
    make_snapshot(-1, -1),
    make_snapshot(
        -2, -1, mag=[], plasma=[PLASMA_HEADER], magnetometers=[], protons=[None]
    ),
    make_snapshot(
        -3,
        -1,
        mag=[None, [tag(0), "1"]],
        plasma=[["speed"], ["2"]],
        magnetometers=[None],
        protons=[proton(0, "1")],
    ),
    make_snapshot(
        -4,
        -1,
        mag=[
            ["bt", "time_tag", None, "bx_gsm", "bt"],
            ["1.015", tag(0), "x", "-0.001", "9"],
            ["0.125", "2025-01-01T00:00:59.9+02:00", "x", "NaN"],
            ["3"],
            None,
            ["4", "2025-02-30 00:00", "x", "junk"],
            ["5", "2025-01-01 00:07Z", "x", " 1e2 "],
        ],
        plasma=[
            PLASMA_HEADER,
            [tag(0), "1", "2", "2.5"],
            [tag(0), "1", "2", "-2.5"],
            [tag(1), "", "2", "3"],
        ],
        magnetometers=[
            {"time_tag": tag(2), "he": None, "hp": "1,25", "hn": "1", "total": "1e15"}
        ],
        protons=[
            proton(0, "12.345", ">=0.5 MeV"),
            proton(0, "0.004", "n/a"),
            proton(0, None),
            proton(0, "9.999"),
            proton(9, "10", None),
        ],
    ),
    make_snapshot(-5, -2, 1, **feeds(range(-20, 20), "1")),
    make_snapshot(-6, -2, 2, **feeds(range(-5, 5), "2")),
    make_snapshot(-7, -2, 2, **feeds(range(-2, 2), "3")),
    make_snapshot(-8, -2, 3, **feeds([0, -26 * 60 + 180, -26 * 60 + 179, -9000], "1")),
    make_snapshot(-9, -2, 4, **feeds([0, 1], "junk")),
    make_snapshot(
        -10,
        -3,
        mag=[
            MAG_HEADER,
            *([tag(minute), "0", "0", str(minute**2 % 7)] for minute in range(-40, 10)),
        ],
        magnetometers=[
            {"time_tag": tag(minute), "hp": str(minute % 5)}
            for minute in range(-10, 40)
        ],
        protons=[
            proton(minute, flux)
            for minute, flux in [
                (-3000, "11"),
                (-20, "10"),
                (10, "20"),
                (40, "20"),
                (71, "15"),
                (75, "9"),
                (80, "30"),
            ]
        ],
    ),
]

_HIGH_PRECISION_JSON = """[{"name": "Digits", "absolute_magnitude_h": 1.2345678901234567891e1, "estimated_diameter":
    {"feet": {"estimated_diameter_min": 123456.12345678901234567, "estimated_diameter_max": "0.00000000000000001"}}}]"""

_LAKE_FILES = [
    make_lake_file(-1, "neo", "[] trailing text"),
    make_lake_file(-2, "neo", {"name": "Not a list"}),
    make_lake_file(-3, "neo", _HIGH_PRECISION_JSON),
    make_lake_file(
        -4,
        "neo",
        [
            None,
            7,
            {},
            asteroid(
                close_approach_data=[make_approach(""), make_approach(None)],
                is_sentry_object=None,
            ),
        ],
    ),
    make_lake_file(
        -5,
        "neo",
        [
            asteroid(absolute_magnitude_h=None),
            asteroid(estimated_diameter={"feet": bounds("x", "1")}),
        ],
    ),
    make_lake_file(-6, "comets", []),
    make_lake_file(
        -7,
        "news",
        {
            "zeta": [make_story(), None, "text"],
            "none": None,
            "count": 3,
            "alpha": [{"url": None}],
            "empty": [],
        },
    ),
    make_lake_file(-8, "news", {}, file_name="same.json"),
    make_lake_file(-9, "news", "[]", hour=1, file_name="same.json"),
    make_lake_file(
        -10, "weather", {**feeds([0, 1], "2.5049"), "plasma": [], "other": [1]}
    ),
    make_lake_file(
        -11, "weather", {"mag": "none", "protons": [proton(0, "1e-7", ">=2 MeV"), None]}
    ),
]

_NEO_PAGES = [
    response(
        -1, make_catalogue_page("2", asteroid("Late")), hour=2, run_id=-1, page_no=0
    ),
    response(
        -2,
        make_catalogue_page(
            3.0, asteroid("Kept"), None, asteroid(None, orbital_data={})
        ),
        1,
        run_id=-1,
        page_no=0,
    ),
    response(
        -3,
        make_catalogue_page(9, asteroid("Refused")),
        run_id=-1,
        page_no=0,
        http_status=429,
    ),
    response(-4, {"near_earth_objects": None}, run_id=-1, page_no=1),
    response(
        -5,
        make_catalogue_page(
            9, asteroid(orbital_data=[]), asteroid(close_approach_data=None)
        ),
        run_id=-1,
        page_no=2,
    ),
    *(
        response(
            -10 - index, make_catalogue_page(9, asteroid()), run_id=-1, page_no=page_no
        )
        for index, page_no in enumerate([-1, 3, 999, 1000, 1999, 2000])
    ),
    response(-20, make_catalogue_page(1.5, asteroid()), run_id=-2, page_no=0),
    response(-21, "[]", run_id=-3, page_no=0),
    response(-22, make_catalogue_page(5, asteroid()), run_id=-3, page_no=1),
]

_NEWS_PAGES = [
    make_news_page(
        -1,
        "first",
        "b",
        make_story(published_at="2024-12-31T12:00:00Z"),
        None,
        run_id=-1,
    ),
    make_news_page(
        -2, "b", "c", make_story(published_at="2024-12-31T11:59:59.999999Z"), run_id=-1
    ),
    make_news_page(
        -3, "c", "b", make_story(published_at="2030-01-01T00:00:00Z"), run_id=-1
    ),
    make_news_page(-4, "unlinked", "b", make_story(), run_id=-1),
    make_news_page(-5, "b", None, make_story("Later reply"), run_id=-1, hour=1),
    make_news_page(
        -6, "second start", None, make_story(), run_id=-1, hour=1, is_first=True
    ),
    make_news_page(-7, "first", "", make_story(), run_id=-1, category="blogs"),
    make_news_page(
        -8, "", None, make_story("Behind an empty link"), run_id=-1, category="blogs"
    ),
    make_news_page(-9, "b", None, make_story("No start"), run_id=-2),
]

_WEATHER_RESPONSES = [
    *make_weather_run(-10, -1, 0, feeds([0, 1])),
    *make_weather_run(
        -20,
        -1,
        12,
        {
            **feeds([2]),
            "mag": [],
            "plasma": [["speed", "time_tag"], ["1", "x"]],
            "wind": [],
        },
    ),
    *make_weather_run(-30, -1, 13, {**feeds([3]), "protons": {"error": {}}}),
    *make_weather_run(-40, -1, 24, {**feeds([4]), "protons": [None, {"flux": 1}]}),
]

_STORED_FACT = {
    "published_minute": hours(-10),
    "category_name": "articles",
    "score": 0.25,
}

EDGE_CASE_ROWS = {
    "neo_records": _NEO_RECORDS,
    "news_items": _NEWS_ITEMS,
    "weather_snapshots": _WEATHER_SNAPSHOTS,
    "lake_files": _LAKE_FILES,
    "neo_pages": _NEO_PAGES,
    "news_pages": _NEWS_PAGES,
    "weather_responses": _WEATHER_RESPONSES,
    "sentiment_lexicon": [
        {"word": "good's", "polarity": 0.25, "intensity": 1.0, "is_modifier": False}
    ],
    "stored_sources": [
        {"source_id": -1, "source_name": "Site A"},
        {"source_id": -2, "source_name": "Site A"},
        {"source_id": -3, "source_name": None},
        {"source_id": -4, "source_name": ""},
    ],
    "stored_news_details": [
        {"news_id": -1, "title": "Launch", "summary": "A good flight.", "url": "old"},
        {"news_id": -2, "title": "Launch", "summary": "A good flight."},
        {"news_id": -3},
        {"news_id": -4},
    ],
    "stored_news_facts": [
        {"fact_sheet_id": -1, "news_id": -1, "source_id": -1, **_STORED_FACT},
        {"fact_sheet_id": -2, "news_id": -99, "source_id": -99, **_STORED_FACT},
        {"fact_sheet_id": -2, "news_id": -99, "source_id": -99, **_STORED_FACT},
        {"fact_sheet_id": -3},
        {"fact_sheet_id": -4},
    ],
}
