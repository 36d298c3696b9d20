-- The reactions in the order that settles ties, with their sentiments. Place 0 is for none at all.
SELECT * FROM (VALUES
    (0, 'None', 'No Engagement'),
    (1, 'Love', 'Positive'),
    (2, 'Like', 'Positive'),
    (3, 'Haha', 'Funny / Sarcasm'),
    (4, 'Wow', 'Surprise / Shock'),
    (5, 'Sad', 'Sad / Empathetic'),
    (6, 'Angry', 'Negative')
) AS labels(place, reaction, sentiment)
