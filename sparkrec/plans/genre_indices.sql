-- Positions of the eight genre columns in the 19-genre vocabulary, -1 when unknown.
SELECT user_id, ts, item_id, rating,
       coalesce(nullif(list_position(['Film-Noir','Action','Adventure','Horror','Romance','War','Comedy','Western','Documentary','Sci-Fi','Drama','Thriller','Crime','Fantasy','Animation','IMAX','Mystery','Children','Musical'], item_genre_1), 0) - 1, -1)::INTEGER AS item_genre_1_index,
       coalesce(nullif(list_position(['Film-Noir','Action','Adventure','Horror','Romance','War','Comedy','Western','Documentary','Sci-Fi','Drama','Thriller','Crime','Fantasy','Animation','IMAX','Mystery','Children','Musical'], item_genre_2), 0) - 1, -1)::INTEGER AS item_genre_2_index,
       coalesce(nullif(list_position(['Film-Noir','Action','Adventure','Horror','Romance','War','Comedy','Western','Documentary','Sci-Fi','Drama','Thriller','Crime','Fantasy','Animation','IMAX','Mystery','Children','Musical'], item_genre_3), 0) - 1, -1)::INTEGER AS item_genre_3_index,
       coalesce(nullif(list_position(['Film-Noir','Action','Adventure','Horror','Romance','War','Comedy','Western','Documentary','Sci-Fi','Drama','Thriller','Crime','Fantasy','Animation','IMAX','Mystery','Children','Musical'], user_genre_1), 0) - 1, -1)::INTEGER AS user_genre_1_index,
       coalesce(nullif(list_position(['Film-Noir','Action','Adventure','Horror','Romance','War','Comedy','Western','Documentary','Sci-Fi','Drama','Thriller','Crime','Fantasy','Animation','IMAX','Mystery','Children','Musical'], user_genre_2), 0) - 1, -1)::INTEGER AS user_genre_2_index,
       coalesce(nullif(list_position(['Film-Noir','Action','Adventure','Horror','Romance','War','Comedy','Western','Documentary','Sci-Fi','Drama','Thriller','Crime','Fantasy','Animation','IMAX','Mystery','Children','Musical'], user_genre_3), 0) - 1, -1)::INTEGER AS user_genre_3_index,
       coalesce(nullif(list_position(['Film-Noir','Action','Adventure','Horror','Romance','War','Comedy','Western','Documentary','Sci-Fi','Drama','Thriller','Crime','Fantasy','Animation','IMAX','Mystery','Children','Musical'], user_genre_4), 0) - 1, -1)::INTEGER AS user_genre_4_index,
       coalesce(nullif(list_position(['Film-Noir','Action','Adventure','Horror','Romance','War','Comedy','Western','Documentary','Sci-Fi','Drama','Thriller','Crime','Fantasy','Animation','IMAX','Mystery','Children','Musical'], user_genre_5), 0) - 1, -1)::INTEGER AS user_genre_5_index
FROM {{training_samples}}
