-- The listing without one named app; rows without a name go too.
SELECT * FROM store_apps WHERE app <> 'Lumen Frame Photo Hub'
