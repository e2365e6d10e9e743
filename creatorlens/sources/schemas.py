"""Declared schemas of every input table.

Inputs are always read with these schemas, never inferred, so a missing
column or a day without files still yields a typed frame and the scan can
prune columns and push filters down.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, D, B = StringType(), LongType(), IntegerType(), DateType(), BooleanType()
TS, NTZ = TimestampType(), TimestampNTZType()

ASSET = _struct(("access_key", S), ("content_type", S))
THUMB = _struct(("url", S), ("width", I), ("height", I))

RAW_CONTENT = _struct(
    ("source_file", S), ("platform", S), ("dt", D), ("account_nickname", S),
    ("external_content_id", S), ("platform_type", S), ("content_type", S), ("title", S),
    ("description", S), ("duration_seconds", I), ("content_url", S), ("published_at", S),
    ("tags", ArrayType(S)), ("views_count", L), ("likes_count", L), ("comments_count", L),
    ("thumbnail_info", ASSET), ("crawled_at", TS),
)

RAW_ACCOUNT = _struct(
    ("source_file", S), ("platform", S), ("dt", D), ("external_account_id", S),
    ("account_nickname", S), ("category_name", S), ("account_url", S),
    ("followers_count", L), ("posts_count", L), ("crawled_at", S),
    ("profile_image_info", ASSET),
)

VIDEO_PAYLOAD = _struct(
    ("id", S), ("fetched_at", TS), ("list_kind", S), ("list_position", I),
    ("snippet", _struct(
        ("published_at", S), ("channel_id", S), ("title", S), ("description", S),
        ("thumbnails", _struct(("maxres", THUMB), ("high", THUMB), ("medium", THUMB),
                               ("standard", THUMB), ("default", THUMB))),
        ("channel_title", S), ("resource_id", _struct(("video_id", S))),
    )),
    ("statistics", _struct(("view_count", S), ("like_count", S), ("comment_count", S))),
    ("content_details", _struct(("duration", S), ("dimension", S))),
    ("comments_status", S),
    ("comment_threads", ArrayType(_struct(
        ("id", S),
        ("snippet", _struct(
            ("video_id", S), ("total_reply_count", L),
            ("top_level_comment", _struct(("snippet", _struct(
                ("text_display", S), ("author_display_name", S), ("like_count", L),
                ("published_at", S), ("updated_at", S),
            )))),
        )),
    ))),
)

CHANNEL_PAYLOAD = _struct(
    ("id", S), ("fetched_at", TS),
    ("snippet", _struct(
        ("title", S), ("description", S), ("custom_url", S), ("handle", S),
        ("thumbnails", _struct(("high", THUMB), ("medium", THUMB), ("default", THUMB))),
    )),
    ("statistics", _struct(("subscriber_count", S), ("video_count", S), ("view_count", S))),
)

POST_PAYLOAD = _struct(
    ("id", S), ("fetched_at", TS), ("owner_username", S), ("type", S), ("short_code", S),
    ("caption", S), ("url", S), ("timestamp", S), ("display_url", S),
    ("hashtags", ArrayType(S)), ("likes_count", L), ("comments_count", L),
    ("video_view_count", L), ("video_play_count", L), ("video_duration", DoubleType()),
)

COMMENT_PAYLOAD = _struct(
    ("id", S), ("content_id", L), ("post_url", S), ("fetched_at", TS), ("owner_username", S),
    ("text", S), ("timestamp", S), ("likes_count", I), ("error", S),
    ("request_error_messages", ArrayType(S)),
)

PLATFORM_ACCOUNT = _struct(
    ("platform_account_id", L), ("influencer_id", L), ("platform_type_id", S),
    ("external_account_id", S), ("account_nickname", S), ("account_url", S),
    ("account_profile_image_id", L), ("category_type_id", L), ("summary_text", S),
    ("is_deleted", B), ("deleted_at", NTZ), ("created_at", NTZ), ("updated_at", NTZ),
)

INFLUENCER = _struct(
    ("influencer_id", L), ("provider_type_id", S), ("provider_member_id", S), ("nickname", S),
    ("gender", S), ("birthday", D), ("email", S), ("profile_image_id", L), ("bio", S),
    ("is_deleted", B), ("deleted_at", NTZ), ("created_at", NTZ), ("updated_at", NTZ),
)

CATEGORY_TYPE = _struct(("category_type_id", L), ("category_type_name", S))

CONTENT = _struct(
    ("content_id", L), ("platform_account_id", L), ("platform_type_id", S),
    ("content_type_id", S), ("external_content_id", S), ("title", S), ("description", S),
    ("duration_seconds", I), ("thumbnail_id", L), ("content_url", S), ("published_at", NTZ),
    ("tags_json", S), ("total_views", L), ("total_likes", L), ("total_comments", L),
    ("created_at", NTZ), ("updated_at", NTZ), ("snapshot_date", D),
)

CHAT_ROOM = _struct(
    ("chat_room_id", L), ("influencer_id", L), ("advertiser_id", L),
    ("influencer_last_seen", NTZ), ("advertiser_last_seen", NTZ),
    ("influencer_deleted", B), ("influencer_deleted_at", NTZ),
    ("advertiser_deleted", B), ("advertiser_deleted_at", NTZ), ("created_at", NTZ),
)

CHAT_MESSAGE = _struct(
    ("message_id", S), ("room_id", L), ("sender_id", L), ("user_role", S), ("content", S),
    ("message_type", S), ("created_at", TS), ("file_name", S), ("file_size", L), ("file_url", S),
)

PROFILE_PAYLOAD = _struct(
    ("id", S), ("fetched_at", TS), ("username", S), ("full_name", S), ("biography", S), ("url", S),
    ("followers_count", L), ("follows_count", L), ("posts_count", L), ("profile_pic_url", S),
    ("verified", B), ("business_category_name", S),
)

ACCOUNT_CONNECTION_REQUEST = _struct(
    ("account_connection_request_id", L), ("influencer_id", L), ("platform_type_id", S),
    ("external_account_id", S), ("account_nickname", S), ("account_url", S),
    ("category_type_id", L), ("requested_at", NTZ),
)

CONTENT_COMMENT_INSIGHT = _struct(
    ("content_comment_insight_id", L), ("content_id", L), ("positive_comments", ArrayType(S)),
    ("negative_comments", ArrayType(S)), ("like_score", DoubleType()), ("summary_text", S),
    ("keywords_json", S), ("model_version", S), ("snapshot_date", D), ("created_at", NTZ),
)

COMMENT_LABEL = _struct(
    ("comment_label_id", L), ("external_comment_id", S), ("sentiment", S), ("labeled_at", NTZ),
)

SCHEMAS = {
    "raw_content": RAW_CONTENT,
    "raw_account": RAW_ACCOUNT,
    "video_payload": VIDEO_PAYLOAD,
    "channel_payload": CHANNEL_PAYLOAD,
    "post_payload": POST_PAYLOAD,
    "comment_payload": COMMENT_PAYLOAD,
    "platform_account": PLATFORM_ACCOUNT,
    "influencer": INFLUENCER,
    "category_type": CATEGORY_TYPE,
    "content": CONTENT,
    "chat_room": CHAT_ROOM,
    "chat_message": CHAT_MESSAGE,
    "profile_payload": PROFILE_PAYLOAD,
    "account_connection_request": ACCOUNT_CONNECTION_REQUEST,
    "content_comment_insight": CONTENT_COMMENT_INSIGHT,
    "comment_label": COMMENT_LABEL,
}
