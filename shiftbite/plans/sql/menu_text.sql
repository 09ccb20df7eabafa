SELECT restaurant, item_name, search_text
FROM menu_values
