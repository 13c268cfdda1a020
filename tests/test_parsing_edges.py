"""Parsers on small made-up lines that cover the awkward cases."""

from tessera.plans import hourly, ledgers, trade_files, universities, voters, weather


def _lines(spark, lines, path="f"):
    return spark.createDataFrame([(path, line) for line in lines], "path string, line string")


def test_voter_validation_reasons(spark):
    # Made-up voter lines for the test.
    lines = ["1,ann lee,20,green,1.5,7", "2,bo,,green,1.5,7,", "3,cy,+30,blue,2,8", "4,di,-5,blue,2,8",
             "5,ed, 20,blue,2,8", "6,fa,abc,blue,2,8", "7,gu,121,red,1,1", "8,ha,16,red,1,1",
             "9,io,120,red,1,1", "10,ja,15,red,1,1", "", "11,ko,20,red", "12,lu,99999999999999999999,red,1,1"]
    got = {r.line: (r.reason, r.party, r.age) for r in voters.validate_voters(_lines(spark, lines)).collect()}
    assert got["1,ann lee,20,green,1.5,7"] == (None, "green", 20)
    assert got["2,bo,,green,1.5,7,"][0] == "field_count"  # the empty age vanishes, leaving five fields
    assert got["3,cy,+30,blue,2,8"] == (None, "blue", 30)
    assert got["4,di,-5,blue,2,8"][0] == "bad_age"
    assert got["5,ed, 20,blue,2,8"][0] == "age_not_integer"
    assert got["6,fa,abc,blue,2,8"][0] == "age_not_integer"
    assert got["7,gu,121,red,1,1"][0] == "bad_age"
    assert got["8,ha,16,red,1,1"][0] is None and got["9,io,120,red,1,1"][0] is None
    assert got["10,ja,15,red,1,1"][0] == "bad_age"
    assert got[""][0] == "field_count" and got["11,ko,20,red"][0] == "field_count"
    assert got["12,lu,99999999999999999999,red,1,1"][0] == "bad_age"
    stats = {r.party: tuple(r)[1:] for r in voters.age_by_party(voters.validate_voters(_lines(spark, lines))).collect()}
    assert stats == {"green": (1, 20, 20, 20), "blue": (1, 30, 30, 30), "red": (2, 16, 120, 68)}


def test_ledger_lines(spark):
    # Made-up ledger lines for the test.
    lines = ["1901 605 724 -119 ..........", "  TQ   1 2 -7  ", "1902 1 2 ..........", "1901-1905 1 2 3",
             "2020 estimate 1 2 3", "1903 1 2", "", "1904\t1\t2\t+5"]
    rows = sorted(tuple(r) for r in ledgers.ledger_rows(_lines(spark, lines)).collect())
    # Splitting on white space makes field 4 of "2020 estimate 1 2 3" the surplus 2.
    assert rows == [("f", "1901", -119), ("f", "1904", 5), ("f", "2020", 2), ("f", "TQ", -7)]
    ext = ledgers.surplus_extremes(ledgers.ledger_rows(_lines(spark, lines))).collect()[0]
    assert (ext.min_surplus, ext.min_label, ext.max_surplus, ext.max_label) == (-119, "1901", 5, "1904")


def test_budget_export_lines(spark):
    # Made-up export lines for the test.
    lines = ['1909\t991\t"1,046"\t-55\t..........', '2021 estimate\t"1"\t"2"\t"-1"', "1901–1905\t1\t2\t3",
             'TQ\t"-1,000"\tx\t"2,500"', "Year\tIncome\tSpending\tBalance", "1950\t1\t2\t"]
    rows = sorted(tuple(r)[1:] for r in ledgers.clean_budget_export(_lines(spark, lines)).collect())
    assert rows == [("1909", 991, 1046, -55), ("TQ", -1000, None, 2500)]


def test_trade_lines(spark):
    # Made-up trade lines for the test.
    lines = ["# comment", "", "AB,1.5,100,1709510400000", "CD , 2 , 3 , 4", "EF,n/a,1,2", "GH,1e3,1,2",
             "IJ,.5,1,2", "KL,1.5,1", "MN,1.5,1,2,3", "OP,-1.25,+7,9"]
    parsed = {r.line: (r.reason, r.symbol, r.price, r.volume, r.time_ms)
              for r in trade_files.parse_trade_lines(_lines(spark, lines)).collect()}
    assert parsed["AB,1.5,100,1709510400000"] == (None, "AB", 1.5, 100, 1709510400000)
    assert parsed["CD , 2 , 3 , 4"] == (None, "CD", 2.0, 3, 4)
    assert parsed["EF,n/a,1,2"][0] == "bad_price" and parsed["GH,1e3,1,2"][0] == "bad_price"
    assert parsed["IJ,.5,1,2"][2] == 0.5 and parsed["OP,-1.25,+7,9"][1:] == ("OP", -1.25, 7, 9)
    assert parsed["# comment"][0] == parsed[""][0] == parsed["KL,1.5,1"][0] == parsed["MN,1.5,1,2,3"][0] == "field_count"


def test_university_records(spark):
    # Made-up university records for the test.
    text = ("(record A\n   (sat verbal 500)\n   (sat math 600)))\n"
            "(record B\n   (sat math 400)\n   (note verbal none)\n   (sat verbal 300)))\n"
            "(record C\n   (sat verbal 450)\n   (sat math 10%)))\n"
            "(record D\n   (sat math 700)))\n"
            "(record E\n   (sat verbal 1) (sat math 2)))\ntrailing text without end")
    texts = spark.createDataFrame([("u", text)], "path string, text string")
    records = universities.records_from_text(texts)
    assert records.count() == 5
    kept = sorted(tuple(r) for r in universities.kept_records(records).collect())
    assert kept == [(1, 2), (500, 600)]
    stats = {r.attribute: tuple(r)[1:] for r in universities.attribute_stats(universities.kept_records(records)).collect()}
    assert stats == {"verbal": (2, 1, 500, 250), "math": (2, 2, 600, 301)}


def test_hourly_short_line_and_missing_marker(spark):
    # Made-up fixed-width lines for the test.
    full = "WX000000001 01 05" + "".join(f"{v:>7}" for v in [1, -9999] + list(range(22)))
    cells = {(r.row_key, r.qualifier): r.value for r in hourly.parse_hourly(_lines(spark, [full, "WX00000000"])).collect()}
    assert cells[("WX0000000010105", "v01")] == "1" and cells[("WX0000000010105", "v02")] == "-9999"
    assert cells[("WX0000000010105", "v24")] == "21"
    assert cells[("WX00000000", "v01")] == ""


def test_weather_lines(spark):
    # Made-up weather lines for the test.
    wind = weather.parse_wind(_lines(spark, ["1971,jan,26.2", "1971,feb,NULL", "x,mar,4"],
                                     path="w/wind_Some_Place_1.csv")).collect()
    assert [r.station for r in wind] == ["Some_Place_1"] * 3
    assert wind[1].knots is None and wind[2].year is None
    wide = weather.wide_to_long(weather.parse_wide_temperature(
        _lines(spark, ["S,1970,1,,3,4,5,6,7,8,9,10,11,"]))).collect()
    assert [r.month for r in wide] == list(weather.MONTHS)
    assert wide[1].celsius is None and wide[11].celsius is None and len(wide) == 12
