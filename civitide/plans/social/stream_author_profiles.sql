-- uses: author_profiles
SELECT * FROM author_profiles
