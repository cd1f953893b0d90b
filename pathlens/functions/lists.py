"""Event-name lists used by the standard reports, and list parsing."""

from __future__ import annotations

# Engagement events: actions that show a user engaging with content or commerce
# (the report of existing-user and new-user session paths).  Spelling as sent by
# the app, including "hashtage".
ENGAGEMENT_EVENTS = (
    "click_buy_confirm_button",
    "click_add_wishlist",
    "click_goods_detail_add_cart",
    "click_like",
    "click_follow",
    "click_collect",
    "click_upload_button",
    "click_upload_hashtage_recommend",
    "create_style_success",
    "create_review_success",
    "create_comment",
    "click_recommend_user_follow",
    "click_onboarding_recom_user_follow",
    "click_recommend_user_follow_button",
    "click_follow_back_button",
    "create_info_comment",
    "send_shoppable_live_message",
    "visit_order_complete",
    "download_picture",
    "take_screenshot",
)

# Navigation events: visits to the app's feeds and hubs (the feed-path report).
NAVIGATION_EVENTS = (
    "click_style_feed",
    "visit_hot_feed",
    "visit_my_profile",
    "visit_notification_list",
    "visit_new_feed",
    "visit_following_feed",
    "visit_store_home",
    "visit_dailylook_feed",
    "visit_secondhand_feed",
    "visit_beauty_feed",
)

# Activity events: what makes a user count as active in a week.
ACTIVITY_EVENTS = (
    "see_style_feed",
    "open_marketing_push",
    "open_deep_link",
    "open_with_app_link",
)

# The event that marks a new user as having come back in week 1.
RETURN_EVENT = "see_style_feed"

# The event parameter that labels a session within a user.
SESSION_KEY = "ga_session_id"


def split_names(names) -> list[str]:
    """Split comma-separated text into names without trimming; lists pass through."""
    if isinstance(names, str):
        return names.split(",")
    return list(names)
