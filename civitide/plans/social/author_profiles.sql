-- uses: post_table_upsert
SELECT user_id, user_screen_name, '@' || user_screen_name AS user_twitter_handle,
    'https://www.twitter.com/' || user_screen_name AS handle_url,
    user_name, user_url, user_location, user_followers_count, user_favourites_count,
    if(contains(lower(user_location), 'toronto'), 'Toronto, Ontario', user_location)
        AS user_location_clean,
    user_verified, user_statuses_count, user_created_at, hashtags, user_protected,
    possibly_sensitive, coalesce(full_text, text) AS last_tweet, id,
    timezone('America/Toronto', timestamp_ms) AS timestamp_ms
FROM post_table_upsert p
WHERE possibly_sensitive IS NULL OR (NOT possibly_sensitive
    AND user_screen_name NOT IN ('TTCnotices', 'TTChelps', 'TTCNewsroom', 'TTCplanning'))
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY p.timestamp_ms DESC, id DESC) = 1
