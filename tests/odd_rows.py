"""A small snapshot in which nearly every row covers an edge case.

All data, including the malformed JSON and CSV, is synthetic.
"""

import json
from datetime import timedelta

from tests.support import parse_utc

NAN, INFINITY = float("nan"), float("inf")
INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
PHOTO = "MessageMediaPhoto"
HEADER = "image_path,channel_name,message_id,detected_class,confidence,image_category,model_name"
JUNE = parse_utc("2025-06-10 12:00")


def numbered(id_column, rows):
    return [
        {id_column: row_number, **row} for row_number, row in enumerate(rows, start=1)
    ]


def image_path(channel, name):
    return f"data/raw/images/{channel}/{name}"


def message(message_id, channel="pharma", text=None, **overrides):
    defaults = {"message_date": JUNE, "views": 10, "forwards": 1, "loaded_at": JUNE}
    fields = {"message_id": message_id, "channel_name": channel, "message_text": text}
    return defaults | fields | overrides


def make_message_row(attempt_id, message_id, handle="pharma", text=None, **overrides):
    defaults = {
        "message_date": JUNE,
        "views": 20,
        "fetched_at": JUNE + timedelta(days=attempt_id),
    }
    fields = {
        "attempt_id": attempt_id,
        "message_id": message_id,
        "channel_handle": handle,
    }
    return defaults | fields | {"message_text": text} | overrides


def make_detection_row(
    message_id,
    class_name,
    confidence=0.5,
    channel="pharma",
    category="other",
    **overrides,
):
    return {
        "image_path": image_path(channel.strip().lower(), f"{message_id}.jpg"),
        "channel_name": channel,
        "message_id": message_id,
        "detected_class": class_name,
        "confidence": confidence,
        "image_category": category,
        "model_name": "v1",
        "detected_at": JUNE,
    } | overrides


def result(name, boxes, model="v2", **overrides):
    box_structs = boxes and [
        box and {"class_name": box[0], "confidence": box[1]} for box in boxes
    ]
    fields = {
        "image_path": image_path("pharma", name),
        "model_name": model,
        "boxes": box_structs,
    }
    return fields | {"scored_at": JUNE} | overrides


def channel_types():
    type_by_channel = {
        "pharma": "Pharmaceutical",
        "glow-up_9lane": "Cosmetics",
        "vet": "Veterinary",
    }
    return [
        {"channel_name": name, "channel_type": channel_type}
        for name, channel_type in type_by_channel.items()
    ]


def raw_messages():
    glow_channel = "glow-up_9lane"
    unicode_text = (
        "crème CRÈME cre\u0300me ሰላምታ \u212aelvin \u0660\u0664\u0665\u0664 STRAßE"
    )
    rows = [
        message(
            1,
            text="Cream CREAM cream, with 500mg @vet @Pharma @new-shop",
            has_photo=True,
        ),
        message(
            1, "Pharma", "a second spelling", views=11, has_photo=True, scraped_at=JUNE
        ),
        message(
            2,
            " pharma ",
            "padded name, second type: sunscreams",
            views=None,
            forwards=None,
        ),
        message(3, "pharma\t", "  padded text  ", forwards=-1, loaded_at=None),
        message(
            4,
            text="",
            message_date=parse_utc("2025-07-01"),
            loaded_at=parse_utc("2025-06-24"),
        ),
        message(
            5,
            text="   ",
            message_date=parse_utc("2025-06-01"),
            views=0,
            has_photo=False,
        ),
        message(
            6,
            text="\t",
            message_date=parse_utc("2025-05-31 23:59:59.999999"),
            has_photo=True,
        ),
        message(
            7,
            text="old cream",
            message_date=parse_utc("2019-12-31 23:59"),
            has_photo=True,
        ),
        message(8, text="older still", message_date=parse_utc("1969-12-31 23:59:59.5")),
        message(
            9,
            text="clock change",
            message_date=parse_utc("2025-03-09 02:30"),
            views=INT_MAX,
        ),
        message(
            10,
            text="x" * 499 + "💊 cream",
            views=INT_MAX,
            scraped_at=parse_utc("2025-06-30"),
        ),
        message(LONG_MAX, glow_channel, unicode_text, views=70_000),
        message(
            -LONG_MAX - 1,
            glow_channel,
            "100% off\nfoo_bar fooXbar o\nb a\\b mg/ml 💊x💊",
            views=1,
        ),
        message(
            1,
            glow_channel,
            "that this abc @vet @vet ends with 50%",
            has_photo=True,
            views=3,
        ),
        message(
            1,
            "vet",
            "only photos @pharma",
            has_photo=True,
            loaded_at=parse_utc("2025-06-30"),
        ),
        message(1, "quiet", "long ago", message_date=parse_utc("2024-01-01"), views=0),
        message(
            2,
            "quiet",
            "long ago again",
            message_date=parse_utc("2024-01-15"),
            has_photo=True,
        ),
        message(
            3, "quiet", "long long long", message_date=parse_utc("2024-01-22"), views=0
        ),
        message(
            2,
            glow_channel,
            "Gel 5ml, price 30.\r\n GEL 5ml , PRICE 010 birr\nGel, price 1,200",
        ),
        message(
            3,
            glow_channel,
            "gel 5ml, price 10\nGel, price 9999999999\nNew: Gel, price 7",
        ),
        message(None),
        message(None, None, message_date=None, views=-1, loaded_at=None),
        message(20, "   ", message_date=parse_utc("2025-07-01 00:00:01.999999")),
        message(21, "", views=-5),
        message(22, message_date=parse_utc("2025-07-01 00:00:00.000001")),
    ]
    parents = {30: 30, 31: 32, 32: 33, 33: 31, 34: 31, 35: 999, 36: 35, 37: 35, 38: 22}
    parents |= {100 + step: 99 + step for step in range(18)}
    rows += [
        message(child, "talk", reply_to_msg_id=parent)
        for child, parent in parents.items()
    ]
    rows += [message(36, "TALK", reply_to_msg_id=30, views=99)]
    rows += [
        message(n, "ties", views=int(n == 0), forwards=-int(n == 0)) for n in range(8)
    ]
    return numbered("row_id", rows)


def scrape_attempts():
    def make_attempt(run_id, handle, offset_hours, error=None):
        started_at = JUNE + timedelta(hours=offset_hours, microseconds=5)
        return dict(
            run_id=run_id,
            channel_handle=handle,
            started_at=started_at,
            error_reason=error,
        )

    rows = [
        make_attempt(1, "@Pharma", 0),
        make_attempt(1, "\t@@pharma\n", 0),
        make_attempt(1, "twice", 1, "private"),
        make_attempt(1, "twice", 1),
        make_attempt(2, "pharma", 5, ""),
        make_attempt(2, "gone", 9, "not found"),
        make_attempt(2, "twice", -3, "an earlier start"),
        make_attempt(3, "GONE", 9, "still not found"),
        make_attempt(3, "@ spaced", 9),
    ]
    return numbered("attempt_id", rows)


def fetched_messages():
    def make_entity(entity_type, offset, length):
        return {
            "type": f"MessageEntity{entity_type}",
            "offset": offset,
            "length": length,
        }

    entities = [
        *(
            make_entity("Hashtag", 3, 4),
            make_entity("Hashtag", 3, 4),
            make_entity("Mention", 8, 4),
            make_entity("Bold", 3, 4),
        ),
        *(
            make_entity("Url", 0, 2),
            make_entity("Url", 1, 3),
            make_entity("Url", 0, 1),
            make_entity("Url", 8, 5),
        ),
        *(
            make_entity("Url", -1, 3),
            make_entity("Url", 3, 0),
            make_entity("Url", None, 1),
            make_entity("Url", 1, None),
        ),
        *(make_entity("Url", INT_MAX, INT_MAX), None),
    ]
    rows = [
        make_message_row(
            1, 1, "@Pharma", "in the lake already", media_type=PHOTO, download_ok=True
        ),
        make_message_row(
            1, 50, "@Pharma", "first sight", media_type=PHOTO, download_ok=False
        ),
        make_message_row(
            1, 50, "@Pharma", "again in one attempt", media_type=PHOTO, views=None
        ),
        make_message_row(
            2,
            50,
            "\t@@pharma\n",
            "💊 #Tag @Vet",
            entities=entities,
            views=25,
            forwards=2,
        ),
        make_message_row(
            2, 51, "\u00a0@pharma\u2003\x1f", None, entities=entities, media_type="Poll"
        ),
        make_message_row(2, 52, message_date=None, media_type=PHOTO, download_ok=True),
        make_message_row(
            2, 53, message_date=parse_utc("2030-01-01 00:00:00.000100"), entities=[]
        ),
        make_message_row(
            2,
            54,
            message_date=parse_utc("2025-03-09 02:30"),
            media_type=PHOTO,
            download_ok=True,
        ),
        make_message_row(
            4, 50, message_date=parse_utc("2025-06-11"), views=-1, fetched_at=JUNE
        ),
        make_message_row(4, 2, views=0, forwards=None),
        make_message_row(4, 10, views=5),
        make_message_row(4, 5, views=0, forwards=1),
        make_message_row(5, 60, text="of a failed attempt"),
        make_message_row(9, 1, "@ spaced", "a/b"),
        make_message_row(99, 1, "@@", "no name, unknown attempt"),
    ]
    rows = numbered("fetch_id", rows)
    return rows + rows[1:4]


def lake_files():
    def make_record(message_id, **overrides):
        return {
            "message_id": message_id,
            "date": "2025-06-10T12:00:00+00:00",
        } | overrides

    photo = {"has_photo": True, "local_path": "p.jpg", "type": PHOTO, "size": 1}
    contents = {
        "b/2025-06-10/pharma.json": [
            make_record(
                1, text="differs", media=photo, entities=[{"type": "x"}, 7, None]
            ),
            make_record(
                70, text="first", views=-3, date="2025-06-10T15:00:00+03:00", pinned=[1]
            ),
            make_record(70, text="repeat", date="2025-06-10T12:00:00"),
            make_record(
                None,
                text=None,
                media=None,
                entities="[1]",
                date="2025-06-10T12:00:00.25Z",
            ),
            make_record(
                5, text="   ", date="2025-06-01T00:00:00Z", views=0, forwards=1
            ),
            make_record(
                4, date="2025-07-01T00:00:00Z", views=10, media={}, entities={"a": 1}
            ),
            {},
        ],
        "a/2025-06-10/pharma.json": [
            make_record(70, text="first by path"),
            make_record(None),
        ],
        "a/2025-06-10/Pharma.json": [
            make_record(LONG_MAX, views=INT_MAX, _raw_channel="@Pharma")
        ],
        "a/not a day=%2F/dotted.name.json": [
            make_record(1, from_id="7", text='"quoted" \\ \n 💊')
        ],
        "a/2025-06-10/empty.json": [],
        "a/2025-06-10/upper.JSON": [make_record(1)],
        "a/2025-06-10/partial.json.tmp": [make_record(1)],
        "a/2025-06-10/object.json": make_record(1),
        "a/2025-06-10/null.json": None,
    }
    bad_records = [
        None,
        "text",
        [],
        7,
        make_record("1"),
        make_record(1.0),
        make_record(LONG_MAX + 1),
        make_record(True),
    ]
    bad_records += [
        make_record(1, views=INT_MAX + 1),
        make_record(1, forwards=""),
        make_record(1, text=5),
    ]
    bad_records += [
        make_record(1, from_id={}),
        make_record(1, _raw_channel=False),
        make_record(1, media=[]),
    ]
    bad_records += [
        make_record(1, media={"has_photo": 1}),
        make_record(1, media={"type": 1}),
    ]
    bad_records += [
        make_record(1, date=text)
        for text in ("", "2025-06-10", "2025-02-30T00:00:00Z", 2025)
    ]
    bad_records += [make_record(1, _scraped_at="yesterday")]
    for index, bad_record in enumerate(bad_records):
        contents[f"0/2025-06-10/bad{index}.json"] = [make_record(80), bad_record]

    json_by_path = {
        path: json.dumps(content, indent=1) for path, content in contents.items()
    }
    valid_json = json.dumps([make_record(50)])
    for index, text in enumerate(
        [
            "",
            valid_json[:-1],
            valid_json + valid_json,
            valid_json + "}",
            valid_json + " x",
        ]
    ):
        json_by_path[f"0{index}/2025-06-10/pharma.json"] = text
    rows = [(f"data/raw/messages/{path}", text) for path, text in json_by_path.items()]
    rows.append(("loose.json", f" {valid_json}\n"))
    return [
        {
            "file_path": path,
            "content": text,
            "modified_at": JUNE + timedelta(hours=index // 3),
        }
        for index, (path, text) in enumerate(rows, start=2)
    ]


def summary_files():
    success_json = '{"status": "success", "total_messages": 3, "total_images": 1}'
    contents = [
        f'{{"a": {success_json}, "b": {{"status": "error", "total_messages": 2}}, "c": {{}}}}',
        f'{{"a": {success_json}, "a": 1, "b": [], "b": {success_json}, "c": null, "d": {json.dumps(success_json)}}}',
        '{"a": {"total_messages": "3", "total_images": 2, "status": "success"}}',
        '{"a": {"status": ["success"], "total_messages": 2.0, "total_images": true}}',
        '{"a": {"total_messages": {"total_images": 9}, "total_images": -4}}',
        *("{}", f"[{success_json}]", "", "null", f'{{"a": {success_json}', "{} {}"),
    ]
    paths = [
        f"logs/scrape_summary_202501{day:02d}_000000.json"
        for day in range(len(contents))
    ]
    files = dict(zip(paths, contents)) | {f"a/{paths[-1]}": "{}", f"z/{paths[0]}": "{}"}
    files |= {"logs/scraper_2026.log": "x", "logs/scrape_summary_2026.JSON": "{}"}
    return [{"file_path": path, "content": text} for path, text in files.items()]


def image_files():
    names = [
        "1.jpg",
        "1.PNG",
        "007.jpeg",
        "+8.webp",
        "-9.jpg",
        "54.jpg",
        "50.JPG",
        "old/6.jpg",
    ]
    names += [
        f"{LONG_MAX}.jpg",
        f"{LONG_MAX + 1}.jpg",
        "x1.jpg",
        " 2.jpg",
        "٣.jpg",
        "4.e.jpg",
    ]
    names += [".jpg", "jpg", "5.gif", "5.jpg.part", "6\n.jpg"]
    paths = [f"/mnt/store/{image_path('pharma', name)}" for name in names]
    paths += [f"/mnt/store/{image_path('Talk ', f'{n}.jpg')}" for n in range(100, 130)]
    paths += ["11.jpg", "/elsewhere/vet/1.jpg", image_path('a, "b"\r\n#', "2.jpg")]
    contents = [b"\xff\xd8" + bytes([index]) for index in range(len(paths))]
    contents[20:25] = [b"", b"\xff", b"<html>", b"\x89PNG", b"RIFF"]
    return [
        {
            "file_path": path,
            "modified_at": JUNE,
            "size_bytes": len(content),
            "content": content,
        }
        for path, content in zip(paths, contents)
    ]


def detector_results():
    invalid_boxes = [
        None,
        (None, 0.9),
        ("cup", None),
        ("cup", NAN),
        ("cup", INFINITY),
        ("cup", 0.24999),
    ]
    rows = [
        result("1.jpg", [("cup", 0.28245), ("person", 0.78125), ("cup", 0.99)]),
        result("1.jpg", [("cup", 0.1), ("cup", 0.25), ("tie", 0.30005)], model="v3"),
        result("1.jpg", [("tie", 0.4)], model="v4"),
        result("1.jpg", [("person", 0.9)], error_text=""),
        result("2.jpg", invalid_boxes),
        result("3.jpg", None),
        result("6.jpg", []),
        result(
            "07.PNG", [*invalid_boxes, ("Person", 1.5), ("", 0.5), (' a,"b" ', 0.5)]
        ),
        result("thumb.jpg", [("person", 0.5)]),
        result("8.gif", [("person", 0.5)]),
    ]
    return numbered("result_id", rows)


def detection_csv_lines():
    files = {
        "good.csv": [
            HEADER,
            "p/1.jpg,pharma,1,cup,0.4,other,v2",
            "p/1.jpg,pharma,1,cup,0.9,other,v2",
            "p/1.jpg, Pharma , +001 ,Cup, 4.5e-1 ,OTHER,v2,extra",
            "",
            '"a, ""b"".jpg","",-2,"no_detection",".5",,',
            'in"side,"closed"after,3,"""",-1.,other,v2',
            ",,0,,0,,",
        ],
        "later.csv": [
            "p/1.jpg,pharma,1,cup,0.1,other,v3",
            "p/9.jpg,pharma,9,car,1.5,other,v3",
        ],
        "header.csv": [HEADER, HEADER],
        "bad.csv": [
            "p/5.jpg,pharma,5,cup,0.4,other,v2",
            *(
                "p,c,1,cup,0.4,other",
                " ",
                'p,c,1,cup,0.4,other,"v2',
                'p,c,1,cup,0.4,other,v2,"x""',
            ),
            *(
                f"p,c,{text},cup,x,other,v2"
                for text in ("", "1.0", "\t1", "1_0", LONG_MAX + 1)
            ),
            *(
                f"p,c,1,cup,{text},other,v2"
                for text in ("", "nan", "inf", "1e999", "1d", "0x1p0")
            ),
            HEADER.upper(),
        ],
    }
    lines = [
        {"file_name": name, "line_text": line} for name in files for line in files[name]
    ]
    return numbered("line_id", lines)


def raw_detections():
    rows = [
        make_detection_row(1, "cup", 0.28245, category="promotional"),
        make_detection_row(1, " Cup", 0.00005, "Pharma ", "PROMOTIONAL "),
        make_detection_row(
            1, "person", 1.00004, category="lifestyle", detected_at=None
        ),
        make_detection_row(1, "cup", 1.0, image_path=image_path("pharma", "1.PNG")),
        make_detection_row(2, "tie", 1.00005, category="product_display"),
        make_detection_row(
            6, "no_detection", 0.0, detected_at=parse_utc("2025-05-31 23:59")
        ),
        make_detection_row(7, "no_detection", 2.0, category="unknown"),
        make_detection_row(999, "car", 0.3),
        make_detection_row(1, "car", 0.3, "nobody"),
        make_detection_row(1, "laptop", 0.3, "vet", "product_display"),
    ]
    invalid_detections = zip(
        ("cup", "car", "tie", "bed"), (-0.1, NAN, INFINITY, -INFINITY)
    )
    rows += [
        make_detection_row(2, name, confidence, "quiet", "")
        for name, confidence in invalid_detections
    ]
    return numbered("row_id", rows)


def report_requests():
    def make_request(report, channel=None, query=None, limit=None, days=None):
        parameters = dict(
            channel=channel, query_text=query, row_limit=limit, day_count=days
        )
        return {"report": report, **parameters}

    queries = [
        "CREAM",
        "cream",
        "o_b",
        "0\\% o",
        "50\\",
        "a\\\\b",
        "mg\\/ml",
        "💊_💊",
        "crème",
        "%%",
    ]
    queries += ["__", "l%g%a_a", "  ", "(.", "x" * 100, "x" * 101, "💊", "", None]
    rows = [make_request("search", query=query) for query in queries]
    rows += [
        make_request("search", "PHARMA", "e%", limit) for limit in (0, 1, 100, 101)
    ]
    rows += [
        make_request("top_terms", channel)
        for channel in (None, "", "Quiet", " quiet", "nobody")
    ]
    rows += [make_request("top_terms", limit=limit, days=0) for limit in (0, 1, 50, 51)]
    rows += [
        make_request("channel_activity", "Pharma", days=days)
        for days in (None, 0, 1, 365, 366)
    ]
    rows += [
        make_request("channel_activity", channel, limit=0)
        for channel in (None, "nobody", "quiet")
    ]
    rows += [
        make_request(name, "nobody", "x", 0, 0)
        for name in ("visual_content", "Search", None)
    ]
    return numbered("request_id", rows)
