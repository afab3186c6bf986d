"""Travel tables and reports on a few rows whose results were worked out by hand."""

import datetime

import pytest

from starloom.plans import profiles, travel, travel_loads, travel_reports
from starloom.schemas import ARRIVAL_FIELDS
from starloom.session import scratch_path

TEXT = {"i94port", "i94addr", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag", "dtaddto", "gender",
        "insnum", "airline", "fltno", "visatype"}
ARRIVALS = ", ".join(f"`{x}` {'string' if x in TEXT else 'double'}" for x in ARRIVAL_FIELDS)
NAN = float("nan")
DAY = datetime.date


def arrival(cicid, **values):
    return dict.fromkeys(ARRIVAL_FIELDS) | {
        "cicid": float(cicid), "i94yr": 2016.0, "i94mon": 1.0, "i94cit": 582.0, "i94res": 101.0, "i94port": "NYC", "arrdate": 20454.0,
        "i94mode": 1.0, "i94addr": "NY", "depdate": 20456.0, "i94visa": 2.0, "count": 1.0, "dtaddto": "01032016", "visatype": "B2"} | values


# Made-up arrivals.  20454 is 1 January 2016.  The first record repeats exactly.
ROWS = [
    arrival(1), arrival(1), arrival(2, depdate=None, i94addr="ny", i94visa=1.0, dtaddto="D/S"), arrival(3, depdate=NAN, i94port="XXX", i94cit=None),
    arrival(4, depdate=20453.0, i94mon=2.0, i94mode=9.0, i94visa=7.0), arrival(5, arrdate=20455.0, depdate=20465.0, dtaddto="01052016", i94addr=None),
    arrival(6, arrdate=None, visatype=None, dtaddto="13402016", i94port=None),
]
LINES = ["/* value $fake 'X' = 'not; a code' */", "value i94cntyl", "   582 =  'MEXICO; Air Sea'\r", "   101 = 'Old'\r", "   101 = 'Alb''ania '\r", " ;\r",
         "value $i94prtl\r", "\t'NYC'\t=\t'NEW YORK, NY   '\r", "   '007' = 'Port=Bond'\r", ";\r", "Value i94model", " 1 = 'Air'", " 9 = 'Not reported' ;",
         "value i94addrl", " 'NY'='N. YORK'", ";"]
CITIES = ["City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;Foreign-born;Average Household Size;State Code;Race;Count",
          "Ann;New York;30.5;10;20;30;1;;2.5;NY;White;5", "Ann;New York;30.5;10;20;30;1;9;2.5;NY;Asian;6", "Bay;York;x;1;;70;;6;;NY;White;1.5", "Bay;Elsewhere;;;;;;;;;White;1"]


@pytest.fixture(scope="module")
def arrivals(spark):
    return spark.createDataFrame(ROWS, ARRIVALS)


@pytest.fixture(scope="module")
def labels(spark):
    return travel_reports.code_labels(spark.createDataFrame(list(enumerate(LINES)), "line_no long, line string"))


@pytest.fixture(scope="module")
def cities(spark):
    return spark.createDataFrame(list(enumerate(CITIES)), "line_no long, line string")


def rows(df):
    """All rows in a fixed order; NaN as text, since it equals nothing."""
    return sorted((tuple("NaN" if x != x else x for x in r) for r in df.collect()), key=lambda r: [(x is not None, str(type(x)), x) for x in r])


def test_code_lists(labels):
    assert rows(labels) == [("$i94prtl", "007", "Port=Bond"), ("$i94prtl", "NYC", "NEW YORK, NY"), ("i94addrl", "NY", "N. YORK"),
                            ("i94cntyl", "101", "Alb'ania"), ("i94cntyl", "582", "MEXICO; Air Sea"), ("i94model", "1", "Air"),
                            ("i94model", "9", "Not reported")]
    assert rows(travel.dim_country(labels)) == [("101", "Alb'ania"), ("582", "MEXICO; Air Sea")]
    assert rows(travel.dim_port(labels)) == [("007", "Port=Bond"), ("NYC", "NEW YORK, NY")]
    assert rows(travel.dim_state(labels)) == [("NY", "N. YORK")]
    assert rows(travel.dim_mode(labels)) == [("1", "Air"), ("9", "Not reported")]


def test_arrival_tables(arrivals):
    fact = travel.fact_immigration(arrivals)
    assert fact.count() == 7 and fact.columns[:3] == ["cic_id", "year", "month"] and len(fact.columns) == 22
    assert [r for r in rows(fact.select("cic_id", "dep_date")) if r[0] == 3.0] == [(3.0, "NaN")]
    assert rows(travel.dim_personal(fact).select("cic_id", "month", "address")) == [
        (1.0, 1.0, "NY"), (2.0, 1.0, "ny"), (3.0, 1.0, "NY"), (4.0, 2.0, "NY"), (5.0, 1.0, None), (6.0, 1.0, "NY")]
    assert travel.dim_airline(fact).count() == 6


def test_arrivals_decoded(arrivals, labels):
    decoded = rows(travel_reports.arrivals_decoded(arrivals, labels))
    assert len(decoded) == 7
    by_id = {r[0]: r[1:] for r in decoded}
    assert by_id[1.0] == (DAY(2016, 1, 1), DAY(2016, 1, 3), "Air", "MEXICO; Air Sea", "Alb'ania", "NEW YORK, NY", "N. YORK", "Pleasure")
    assert by_id[2.0][1] is None and by_id[2.0][6:] == ("other", "Business")
    assert by_id[3.0][1] is None and by_id[3.0][3] is None and by_id[3.0][5] is None
    assert by_id[4.0][2] == "Not reported" and by_id[4.0][7] is None and by_id[5.0][6] is None and by_id[6.0][0] is None


def test_arrival_counts(arrivals, labels):
    assert rows(travel_reports.arrivals_by_port_month(arrivals, labels)) == [
        (None, 1, None, 1), ("NYC", 1, "NEW YORK, NY", 3), ("NYC", 2, "NEW YORK, NY", 1), ("XXX", 1, None, 1)]
    assert rows(travel_reports.arrivals_by_country_visa(arrivals, labels)) == [
        (None, None, "Pleasure", 1), (582, "MEXICO; Air Sea", None, 1), (582, "MEXICO; Air Sea", "Business", 1), (582, "MEXICO; Air Sea", "Pleasure", 3)]
    weekdays = travel_reports.port_weekday_arrivals(arrivals, labels)
    assert [r for r in rows(weekdays) if r[0] == "NYC"] == [("NYC", "NEW YORK, NY", 5, 3), ("NYC", "NEW YORK, NY", 6, 1)]


def test_stays(arrivals):
    assert rows(travel_reports.stay_length_by_visa(arrivals)) == [("B2", 3, 1, 6.0, 2.0, 10.0)]
    assert rows(travel_reports.overstay_candidates(arrivals)) == [(5.0, "B2", DAY(2016, 1, 2), DAY(2016, 1, 12), DAY(2016, 1, 5), 7)]


def test_visitors_present(spark, arrivals):
    found = rows(travel_reports.visitors_present_by_state(arrivals))
    assert found == [(None, DAY(2016, 1, 2), 1, 0), ("NY", DAY(2016, 1, 1), 1, 1), ("NY", DAY(2016, 1, 2), 1, 1),
                     ("ny", DAY(2016, 1, 1), 0, 1), ("ny", DAY(2016, 1, 2), 0, 1)]
    later = spark.createDataFrame([arrival(1), arrival(9, i94addr="CA", arrdate=20459.0), arrival(8, arrdate=20457.0, depdate=20457.0)], ARRIVALS)
    assert [r[1].day for r in rows(travel_reports.visitors_present_by_state(later)) if r[0] == "NY"] == [1, 2, 3, 4]


def test_monthly_deliveries(spark, arrivals):
    out = scratch_path(spark, "monthly")
    assert rows(travel_loads.append_monthly(spark, arrivals, out)) == [(2016.0, 1.0, 6, 5, 5), (2016.0, 2.0, 1, 1, 1)]
    assert rows(travel_loads.append_monthly(spark, arrivals, out)) == [(2016.0, 1.0, 0, 0, 0), (2016.0, 2.0, 0, 0, 0)]
    fact = travel.fact_immigration(arrivals)
    for name, expected in (("immigration", fact), ("personal", travel.dim_personal(fact)), ("airline", travel.dim_airline(fact))):
        assert rows(spark.read.parquet(f"{out}/{name}").select(*expected.columns)) == rows(expected)


def test_temperatures(spark):
    def readings(city, years, slope=0.0, months=range(1, 13), latitude="1N"):
        return [(f"{y}-{m:02}-01", f"{10 + slope * (y - 1900) + m / 100:.4f}", "0.1", city, "C", latitude, "2E") for y in years for m in months]

    data = readings("Ann", range(1955, 1970), 0.02) + readings("Bay", range(1950, 1958)) + readings("Bay", [1961], months=[1], latitude="5N")
    data += [data[0], ("1961-02-01", None, None, "Ann", "C", "1N", "2E"), ("bad", "x", "", "Ann", "C", "1N", "2E")]
    table = spark.createDataFrame(data, "dt string, AverageTemperature string, AverageTemperatureUncertainty string, City string, Country string, Latitude string, Longitude string")
    fact = travel.fact_temperature(table)
    assert fact.count() == len(data) and fact.select("id").distinct().count() == len(data)
    assert [r[:3] for r in rows(fact) if r[0] is None] == [(None, None, None)]
    normals = {(r[0], r[2], r[4]): r[5:] for r in rows(travel_reports.city_monthly_normals(table))}
    assert len(normals) == 13 and normals["Bay", "5N", 1] == (pytest.approx(10.01), 1)
    assert normals["Ann", "1N", 3] == (pytest.approx(10 + 0.02 * 65 + 0.03), 9)
    (trend,) = rows(travel_reports.city_warming_trend(table))
    assert trend[:5] == ("Ann", "C", "1N", "2E", 15) and trend[5] == pytest.approx(2.0)


def test_demographics(spark, cities, arrivals, labels):
    fact = travel.fact_demographic(cities)
    assert rows(fact.drop("id")) == [
        ("Ann", "New York", 30.5, 10, 20, 30, 1, None, 2.5, "NY", "White", 5), ("Ann", "New York", 30.5, 10, 20, 30, 1, 9, 2.5, "NY", "Asian", 6),
        ("Bay", "Elsewhere", None, None, None, None, None, None, None, None, "White", 1), ("Bay", "York", None, 1, None, 70, None, 6, None, "NY", "White", None)]
    stored = {r.id: r for r in fact.collect()}
    assert all((stored[r.id].city, stored[r.id].race) == (r.city, r.race) for r in travel.dim_population(fact).collect()) and len(stored) == 4
    assert travel.dim_city_statistics(fact).columns == ["id", "city", "state", "state_code", "total_population", "avg_house_hold_size"]
    assert rows(travel_reports.state_demographic_summary(cities)) == [(None, "Elsewhere", 1, None, None, None, None), ("NY", "New York", 2, 100, 1, 6, 0.06)]
    assert rows(travel_reports.arrivals_by_destination_state(arrivals, labels, cities)) == [
        (None, None, 1, None, None), ("NY", "N. YORK", 4, 100, 4000.0), ("ny", None, 1, None, None)]


def test_airports(spark):
    columns = "ident string, type string, name string, elevation_ft string, continent string, iso_country string, iso_region string, municipality string, gps_code string, iata_code string, local_code string, coordinates string"
    data = [("A1", "heliport", " Ann ", "11", "NA", "US", "US-NY", "Bay", None, None, None, "1, 2"), ("A2", "heliport", "B", "x", "NA", "US", "US-NY", "bay", None, "AAA", None, ""),
            ("A3", "closed", "C", None, "NA", "US", "US-NY", None, None, None, None, ""), ("A4", "closed", "D", "5", "EU", "us", "US-NY", None, None, None, None, "")]
    table = spark.createDataFrame(data, columns)
    fact = {r.ident: r for r in travel.fact_airport(table).collect()}
    assert (fact["A1"].elevation_ft, fact["A1"].name, fact["A1"].continent) == (11, " Ann ", "NA") and fact["A2"].elevation_ft is None
    assert rows(travel_reports.us_airport_summary(table)) == [("US-NY", "closed", 1, 0, None, 0), ("US-NY", "heliport", 2, 1, 11.0, 2)]


def test_late_records(spark):
    day = 86_400_000
    first = int(datetime.datetime(2018, 11, 5, tzinfo=datetime.timezone.utc).timestamp() * 1000)
    log = spark.createDataFrame([("log_data/2018/11/2018-11-05-events-0.json", x) for x in (first, first, first - 1, first - 2 * day, None)]
                                + [("log_data/2018/11/2018-11-06-events-0.json", None)], "file_path string, ts long")
    found = [tuple(r)[1:6] for r in sorted(profiles.late_record_report(log).collect())]
    assert found == [(DAY(2018, 11, 5), 5, 1, 2, 2), (DAY(2018, 11, 6), 1, 1, 0, 0)]
