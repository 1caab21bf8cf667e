-- Flag listings whose Android version is exactly 'Varies with device'.
SELECT *, coalesce(android_ver = 'Varies with device', false) AS varies_with_device FROM store_apps
