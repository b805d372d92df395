"""Digests of long licence texts, precomputed with ``licence_digests``."""

from pyspark.sql import DataFrame, SparkSession

from postmart.storage.scratch import create_literal_df

# SHA-256 of each published text in canonical form, keyed by SPDX identifier.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
    "Artistic-1.0-Perl": "5f57d6b61084743b67446ff3e70e44dffcfa2c06c2d4c951b32fe38987af371a",
    "CC0-1.0": "2fcc0a733ca86eb3d1d620d7edf798a1d8fb5566e70adccc61d5e430c420b60f",
    "GFDL-1.2-only": "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    "GFDL-1.3-only": "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    "GPL-1.0-only": "16e91b3c19b3e9e825d57834c75d5ebcbf7cf0fa05dc2697ef1e904212c0c644",
    "GPL-2.0-only": "7583c68eb560fa9587035565eac8cd71aa855411f4756dc012b9b0c791b5ec68",
    "GPL-3.0-only": "4cbf3512a0b691bd4fb622d518113cf4fd518b613f2ed6d313325ce7b9bffba1",
    "LGPL-2.0-only": "5428ef1d5d85c5a8ef03377ec089a724ab103ab5d423ae73c67300ef6a93e6af",
    "LGPL-2.1-only": "d38a79c70db69398e128c1a15500d58eff24b661688f94307f29c8b6d614d59c",
    "LGPL-3.0-only": "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    "MPL-1.1": "cd0828ca197df301a180b07166d24f5f1589f29b3cdcbb064547da36b3897141",
    "MPL-2.0": "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",
}

# Digests of copies that end at "END OF TERMS AND CONDITIONS" and omit the how-to-apply appendix.
NO_APPENDIX_DIGESTS = {
    "Apache-2.0": "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
    "GPL-1.0-only": "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b",
    "GPL-2.0-only": "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    "GPL-3.0-only": "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
    "LGPL-2.0-only": "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    "LGPL-2.1-only": "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
}

# For each canonical text: (prefix, full length in bytes, length without the appendix).
PREFIXES_AND_LENGTHS = {
    "Apache-2.0": (b"apachelicenseversion20january2", 8273, 7428),
    "Artistic-1.0-Perl": (b"theartisticlicensepreamblethei", 4832, None),
    "CC0-1.0": (b"creativecommonslegalcodecc010u", 5595, None),
    "GFDL-1.2-only": (b"gnufreedocumentationlicensever", 16237, None),
    "GFDL-1.3-only": (b"gnufreedocumentationlicensever", 18252, None),
    "GPL-1.0-only": (b"gnugeneralpubliclicenseversion", 9679, 7755),
    "GPL-2.0-only": (b"gnugeneralpubliclicenseversion", 14120, 11957),
    "GPL-3.0-only": (b"gnugeneralpubliclicenseversion", 27680, 25685),
    "LGPL-2.0-only": (b"gnulibrarygeneralpubliclicense", 19897, 18379),
    "LGPL-2.1-only": (b"gnulessergeneralpubliclicensev", 20782, 19266),
    "LGPL-3.0-only": (b"gnulessergeneralpubliclicensev", 5854, None),
    "MPL-1.1": (b"mozillapubliclicenseversion11d", 18628, None),
    "MPL-2.0": (b"mozillapubliclicenseversion20d", 11895, None),
}


def long_licence_digests(spark: SparkSession) -> DataFrame:
    """Return one row per text variant (full or no appendix), in the ``licence_digests`` schema."""
    rows = [
        {
            "licence_id": licence_id,
            "digest": bytes.fromhex(digests[licence_id]),
            "opening": prefix,
            "length": length,
        }
        for licence_id, (prefix, *lengths) in PREFIXES_AND_LENGTHS.items()
        for digests, length in zip((FULL_TEXT_DIGESTS, NO_APPENDIX_DIGESTS), lengths)
        if licence_id in digests
    ]
    return create_literal_df(
        spark, rows, "licence_id string, digest binary, opening binary, length int"
    )
