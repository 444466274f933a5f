"""Menu and shift files written by hand load exactly, or fail with an error."""

from decimal import Decimal

import pytest

from opsight.sources.csv_files import read_menu_csv, read_staffing_csv


def write(tmp_path, text):
    path = tmp_path / "rows.csv"
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_menu_with_empty_name_and_line_break(spark, tmp_path):
    path = write(tmp_path, 'menu_item_id,item_name,category,price\n1,,Grill,1.05\n2,"Two\nlines",NULL,NULL\n3,"",Pasta,\n')
    rows = [tuple(r) for r in read_menu_csv(spark, path).orderBy("menu_item_id").collect()]
    assert rows == [(1, "", "Grill", Decimal("1.05")), (2, "Two\nlines", None, None), (3, "", "Pasta", None)]


def test_reordered_header_fails(spark, tmp_path):
    path = write(tmp_path, "menu_item_id,category,item_name,price\n1,Grill,Burger,1.05\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_menu_csv(spark, path).collect()


def test_staffing(spark, tmp_path):
    path = write(tmp_path, "shift_id,shift_time,staff_count,experience_level,workload_level\nS001,Night,4,Mixed,High\n")
    assert [tuple(r) for r in read_staffing_csv(spark, path).collect()] == [("S001", "Night", 4, "Mixed", "High")]
