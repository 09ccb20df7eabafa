SELECT *,
       regexp_matches(search_text, 'spicy|chilli|chili|hot')::INT AS spicy,
       regexp_matches(search_text, 'noodle|ramen|udon')::INT AS noodles,
       regexp_matches(search_text, 'rice')::INT AS rice,
       regexp_matches(search_text, 'fried|crispy|tempura')::INT AS fried,
       regexp_matches(search_text, 'soup|broth')::INT AS soup,
       regexp_matches(search_text, 'vegan|vegetarian|tofu|plant')::INT AS vegan
FROM menu_text
