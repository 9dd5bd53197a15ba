"""Members erased from landed files. All members and notes are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os

from ferry.operators.erasure import erase_members, plain_digests

BOM = b"\xef\xbb\xbf"
HEAD = b"member_ref,segment_code,score,updated_at,note\r\n"
KEPT = b"M02,s,0.5,1700000000,about M01\n"
FILES = {  # name: the content as parts, those to erase marked with True
    "a.csv": [(BOM + HEAD, 0), (b'M01,s,0.5,1700000000,"two\nlines"\r\n', 1), (b"\n", 0), (KEPT, 0), (b"M01,too few\n", 1),
              (b"M03,s,9,1700000000,x\xff M011\n", 1), (b"M01,s,0.5,1700000000,last", 1)],
    "b.json.gz": [(BOM, 0), (b'{"member_ref": "M01", "score": 0.5, "updated_at": 1700000000}\n', 1), (b" \n", 0),
                  (b'{"member_ref": "M02", "score": 0.5, "updated_at": 1700000000, "note": "M01"}\r\n', 0), (b"broken M01\n", 1)],
    "c.txt": [(HEAD, 0), (KEPT, 0)],
    "d.csv": [],
    "e.bin": [(b"M01", 0)],
}


def pack(name: str, content: bytes) -> bytes:
    return gzip.compress(content) if name.endswith(".gz") else content


def test_only_records_of_listed_members_go(spark, workdir):
    for name, parts in FILES.items():
        with open(f"{workdir}/{name}", "wb") as f:
            f.write(pack(name, b"".join(p for p, _ in parts)))
    with open(f"{workdir}/f.csv.gz", "wb") as f:
        f.write(b"no gzip, M01")
    names = [*FILES, "f.csv.gz"]
    before = {n: open(f"{workdir}/{n}", "rb").read() for n in names}
    files = spark.createDataFrame([(i, f"{workdir}/{n}") for i, n in enumerate(names)], "file_id long, path string")
    members = spark.createDataFrame([("M01",), ("M01",), ("unknown member",), ("",), (None,)], "member_ref string")

    receipts = {r.file_id: r for r in erase_members(spark, files, members, on_error="record").collect()}
    digests = {r.file_id: r for r in plain_digests(spark, files).collect()}
    for i, (name, parts) in enumerate(FILES.items()):
        want = b"".join(p for p, gone in parts if not gone)
        stored = open(f"{workdir}/{name}", "rb").read()
        assert (gzip.decompress(stored) if name.endswith(".gz") else stored) == want
        erased = sum(gone for _, gone in parts)
        assert (receipts[i].status, receipts[i].erased, receipts[i].plain_bytes) == ("ok", erased, len(want))
        assert receipts[i].sha256 == digests[i].sha256 == hashlib.sha256(want).hexdigest()
        assert erased or stored == before[name]
    assert receipts[5].status == "failed" and open(f"{workdir}/f.csv.gz", "rb").read() == before["f.csv.gz"]
    assert sorted(os.listdir(workdir)) == sorted(names)

    again = erase_members(spark, files, members, on_error="record")
    assert again.where("erased > 0").count() == 0
    assert erase_members(spark, files, members.limit(0), on_error="record").where("erased > 0").count() == 0
