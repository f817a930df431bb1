"""Tests for address packing. All addresses, including the malformed ones, are synthetic."""

from tests.support import make_payment, make_silver_df, values
from txlens.functions.addresses import with_packed, with_unpacked
from txlens.schema import SENDER


def test_packing_halves_canonical_address_and_is_lossless_for_any_string(spark):
    canonical = "0x" + "6a" * 20
    addresses = [
        canonical,
        canonical.upper(),
        canonical + "\n",
        canonical[:-1],
        "\1" + "j" * 20,
        "é",
        "",
        None,
    ]
    packed_df = with_packed(
        make_silver_df(
            spark, *(make_payment(address, "shop") for address in addresses)
        ),
        SENDER,
    )
    assert len(values(packed_df, SENDER)[0]) == 21
    assert packed_df.select(SENDER).distinct().count() == len(addresses)
    assert values(with_unpacked(packed_df, SENDER), SENDER) == addresses
