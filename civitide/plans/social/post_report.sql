-- uses: post_table_upsert
SELECT user_screen_name, '@' || user_screen_name AS user_twitter_handle,
    coalesce(full_text, text) AS content,
    format('https://www.twitter.com/{}/status/{}', user_screen_name, id) AS tweet_url,
    user_screen_name IN ('TTCnotices', 'TTChelps', 'TTCNewsroom', 'TTCplanning') AS from_ttc,
    user_screen_name = 'TTCnotices' AS is_notice,
    retweet_of_id IS NOT NULL AS is_retweet, in_reply_to_id IS NOT NULL AS is_reply,
    if(is_reply, 'reply', if(is_retweet, 'retweet', 'first')) AS tweet_type,
    user_name, retweet_of_id, in_reply_to_id, in_reply_to_screen_name, in_reply_to_user_id,
    quote_count, reply_count, retweet_count, favorite_count, user_url, user_location,
    user_followers_count, user_favourites_count, user_verified, user_statuses_count,
    user_created_at, hashtags, user_protected, possibly_sensitive, id, timestamp_ms
FROM post_table_upsert
