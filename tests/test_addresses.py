"""All addresses and typos in these tests are synthetic."""

import random

from tests.support import assert_same_rows, make_df, run_sql
from waybook import quality
from waybook.quality.addresses import standardize_addresses

FULL_ADDRESS = "Calle Mayor 125, piso 3º B, CP 1234"

STANDARD_FORMS = {
    FULL_ADDRESS: FULL_ADDRESS,
    "  CALLE  MAYOR 125,  PISO 3º b,\tcp 1234 ": FULL_ADDRESS,
    "C. Mayor nº 125, piso 3 B, C.P. 1234": FULL_ADDRESS,
    "c/Mayor, 125 pios 3ºB,PC1234": FULL_ADDRESS,
    "CalleMayor1 25, piso 3º B ,CP1 234": FULL_ADDRESS,
    "Clale Mayo r125,p iso 3º ,B CP 1234": FULL_ADDRESS,
    "CalleM ayor 12,5 piso3 º B,C P 1234": FULL_ADDRESS,
    "Av. 9 de Julio 300": "Avenida 9 de Julio 300",
    "Calle 13 456": "Calle 13 456",
    "pje. de la pen\u0303a S/N": "Pasaje De la Peña s/n",
    "Ronda Sur 7, piso 1º C, P 4321": "Ronda Sur 7, piso 1º C, CP 4321",
    "Bv. Lago 2, local 4, CP 8000 - frágil 📦": "Bulevar Lago 2, local 4, CP 8000",
    "Calle Belgrano 10, LOCAL 5": "Calle Belgrano 10, local 5",
    "Calle Belgrano 10B": "Calle Belgrano 10B",
    "Calle Belgrano 10 c, piso 2 A": "Calle Belgrano 10C, piso 2º A",
    "Calle Belgrano 10 BIS, CP 1234": "Calle Belgrano 10 bis, CP 1234",
    "Calle Belgrano 10 P 1234": "Calle Belgrano 10, CP 1234",
    "Calle Mayor 12, CP 12345678901": "Calle Mayor 12, CP 12345678901",
    "frente a  la estación": "frente a la estación",
    " ": None,
    None: None,
}


def collect_standardized(spark, rows):
    result = standardize_addresses(
        make_df(spark, rows, "locality_id BIGINT, address STRING")
    ).collect()
    assert len(result) == len(rows)
    return {(row.locality_id, row.address): row for row in result}


def test_address_variants_map_to_standard_form(spark):
    result = collect_standardized(spark, [(1, address) for address in STANDARD_FORMS])
    assert {
        address: row.standard_address for (_, address), row in result.items()
    } == STANDARD_FORMS
    assert result[1, FULL_ADDRESS][2:] == (
        "Calle",
        "Mayor",
        "125",
        "3º B",
        None,
        "1234",
        None,
        FULL_ADDRESS,
        "ok",
    )
    shop_row = result[1, "Bv. Lago 2, local 4, CP 8000 - frágil 📦"]
    assert (shop_row.unit, shop_row.notes) == ("local 4", "frágil 📦")
    assert result[1, "Calle Mayor 12, CP 12345678901"].postal_code == "12345678901"
    assert result[1, "frente a  la estación"].status == "unparsed"
    assert result[1, " "].status == result[1, None].status == "missing"


def test_long_addresses_are_not_truncated(spark):
    notes = " - ".join(["tocar dos veces, 3"] * 500)
    street = "muy " * 25_000 + "lejos"
    postal_code = "1234567890" * 5000
    correct = f"{street} 1, CP {postal_code}"
    mistyped = f"{street[:-2]}so 1, CP {postal_code[1:]}"
    no_number = "a1 " * 50_000 + "fin"
    many_commas = "Sol 1, x" + " ," * 50_000 + " y"
    addresses = [
        f"Calle Mayor 1 - {notes}",
        *[correct] * 3,
        mistyped,
        no_number,
        many_commas,
    ]
    result = collect_standardized(spark, [(1, address) for address in addresses])
    assert result[1, f"Calle Mayor 1 - {notes}"].notes == notes
    assert (
        result[1, correct].standard_address == f"{street.title()} 1, CP {postal_code}"
    )
    assert result[1, mistyped].standard_address == result[1, correct].standard_address
    assert result[1, no_number].standard_address == no_number
    assert result[1, many_commas].standard_address == many_commas


def test_letter_substitution_is_corrected_only_for_frequent_addresses(spark):
    common = [(1, "Calle Belgrano 10"), (1, "Calle 13 10")] * 50
    rare = [(1, "Calle Belgrsno 10"), (1, "Calle Belgrado 77"), (1, "Calle 14 10")]
    result = collect_standardized(spark, [*common, *rare, (1, "Calle Bellgrano 10")])
    assert [result[key].street for key in rare] == ["Belgrano", "Belgrado", "14"]
    assert result[1, "Calle Bellgrano 10"].street == "Belgrano"


def test_corrects_rare_typos_but_preserves_similar_valid_addresses(spark):
    common = [(1, f"Calle Peñón {number}, CP 1234") for number in range(20)]
    expected = {
        (1, "Calle Peón 3, CP 1324"): "Calle Peñón 3, CP 1234",
        (1, "Calle Penon 4, CP 124"): "Calle Peñón 4, CP 1234",
        (1, "Calle ePñón 88, piso º2 A"): "Calle Peñón 88, piso 2º A",
        (None, "Calle Pñeón 5, CP 124"): "Calle Peñón 5, CP 124",
        (1, "Calle Piñón 6, CP 1235"): "Calle Piñón 6, CP 1235",
        (1, "Calle Peón 77"): "Calle Peón 77",
    }
    result = collect_standardized(spark, common + list(expected))
    assert {key: result[key].standard_address for key in expected} == expected
    assert [result[key].status for key in expected] == ["corrected"] * 4 + ["ok"] * 2


def test_corrects_most_typos_injected_into_sample_addresses(spark, sample):
    rows = run_sql(sample, "SELECT locality_id, address FROM shipments").to_pylist()
    rows = [tuple(row.values()) for row in rows]
    frequent_addresses = run_sql(
        sample,
        r"""SELECT locality_id, address FROM shipments
            WHERE regexp_full_match(address, '\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}+ \d+(, CP \d{4})?')
            GROUP BY ALL HAVING count(*) >= 4 ORDER BY ALL""",
    ).to_pylist()
    rng = random.Random(6)
    clean = {tuple(row.values()): row["address"] for row in frequent_addresses}
    mistyped = {}
    for locality_id, address in clean:
        i = rng.choice([i for i in range(len(address) - 1) if not address[i].isdigit()])
        typo = rng.choice([address[i + 1], address[i + 1] + address[i]])
        mistyped[locality_id, address[:i] + typo + address[i + 2 :]] = address

    result = collect_standardized(spark, rows + list(mistyped))

    def compute_accuracy(expected) -> float:
        return sum(
            result[key].standard_address == address for key, address in expected.items()
        ) / len(expected)

    assert len(mistyped) > 500
    assert compute_accuracy(mistyped) >= 0.95
    assert compute_accuracy(clean) >= 0.995


def test_preserves_shipment_rows_and_parses_nearly_all_addresses(
    spark, sample, as_if_large
):
    result = quality.address_standardization(spark, sample).toArrow()
    columns = ["order_id", "locality_id", "address"]
    assert_same_rows(
        result.select(columns), run_sql(sample, "FROM shipments").select(columns)
    )
    assert result["status"].to_pylist().count("unparsed") < 0.001 * len(result)
